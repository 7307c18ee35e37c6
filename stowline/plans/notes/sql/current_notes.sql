-- The notes of the newest copy. `vector` is null unless the embedding is usable.
SELECT note_id, file_path, text, CASE
    WHEN len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
    THEN embedding::DOUBLE[]
END AS vector
FROM note_files
WHERE synced_on = (SELECT max(synced_on) FROM note_files)
    AND text IS NOT NULL AND ends_with(file_path, '.md')
