-- uses: current_notes
SELECT
    a.note_id AS note_a, b.note_id AS note_b,
    round(list_cosine_similarity(a.vector, b.vector), 9) AS similarity
FROM current_notes a JOIN current_notes b ON a.note_id < b.note_id
WHERE similarity > 0.7
