-- uses: asked_questions, current_notes
-- Each question's ten best notes by the given embeddings, without a threshold.
SELECT
    message_id,
    (row_number() OVER (PARTITION BY message_id ORDER BY score DESC, note_id))::INTEGER AS rank,
    note_id, score
FROM (
    SELECT message_id, note_id, round(list_cosine_similarity(q.vector, n.vector), 9) AS score
    FROM asked_questions q JOIN current_notes n ON len(q.vector) = len(n.vector)
)
QUALIFY rank <= 10
