SELECT
    source, vector_id, norm,
    if(norm > 0, list_transform(vector, lambda x: x / norm), NULL) AS unit_vector
FROM (
    SELECT *, CASE
        WHEN len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
        THEN sqrt(coalesce(list_sum(list_transform(vector, lambda x: x * x)), 0))
    END AS norm
    FROM (
        SELECT 'embeddings' AS source, vec_id AS vector_id, embedding::DOUBLE[] AS vector
        FROM embeddings
        UNION SELECT 'chat_messages', message_id, embedding FROM chat_messages WHERE bot = 'notes'
    )
)
