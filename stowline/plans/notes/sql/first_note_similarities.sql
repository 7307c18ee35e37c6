-- uses: current_notes
WITH chosen AS (FROM current_notes WHERE vector IS NOT NULL ORDER BY note_id LIMIT 10)
SELECT
    a.note_id AS note_a, b.note_id AS note_b,
    list_cosine_similarity(a.vector, b.vector) AS similarity
FROM chosen a JOIN chosen b ON a.note_id < b.note_id
