-- uses: hashed_text_search, current_notes
SELECT search_no, message_id, rank, note_id, score, file_path, text[1:100] AS preview
FROM hashed_text_search
JOIN (VALUES (1, 10, 0.35), (2, 10, 0.5), (3, 5, 0.4)) searches (search_no, k, threshold)
    ON rank <= k AND score > threshold
JOIN current_notes USING (note_id)
