-- Each question once. `vector` is null unless the embedding is usable.
SELECT DISTINCT message_id, chat_id, text, CASE
    WHEN len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
    THEN embedding::DOUBLE[]
END AS vector
FROM chat_messages
WHERE bot = 'notes' AND text NOT LIKE '/%'
