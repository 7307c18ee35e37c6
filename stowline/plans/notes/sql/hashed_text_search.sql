-- uses: hashed_texts
SELECT
    message_id,
    (row_number() OVER (PARTITION BY message_id ORDER BY score DESC, note_id))::INTEGER AS rank,
    note_id, score
FROM (
    SELECT message_id, note_id, round(list_inner_product(q.vector, n.vector), 9) AS score
    FROM (SELECT message_id, h.vector FROM asked_questions JOIN hashed_texts h USING (text)) q
    JOIN (SELECT note_id, h.vector FROM current_notes JOIN hashed_texts h USING (text)) n
        ON len(q.vector) = len(n.vector)
)
WHERE score > 0.35
QUALIFY rank <= 10
