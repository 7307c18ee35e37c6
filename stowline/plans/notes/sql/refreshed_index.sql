-- uses: hashed_texts
WITH earlier AS (
    SELECT DISTINCT note_id, file_path, text FROM (
        FROM note_files QUALIFY dense_rank() OVER (ORDER BY synced_on DESC) = 2
    )
    WHERE text IS NOT NULL AND ends_with(file_path, '.md')
)
SELECT note_id, CASE
    WHEN e.text IS NULL THEN 'added'
    WHEN n.text IS NULL THEN 'removed'
    WHEN n.text <> e.text THEN 'edited'
    WHEN n.file_path <> e.file_path THEN 'moved'
    ELSE 'kept'
END AS action, coalesce(n.file_path, e.file_path) AS file_path, h.vector AS unit_vector
FROM current_notes n
FULL JOIN earlier e USING (note_id)
LEFT JOIN hashed_texts h ON h.text = n.text
