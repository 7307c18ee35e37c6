-- uses: hashed_text_search
SELECT
    message_id, chat_id, coalesce(ids, []) AS note_ids,
    e'Контекст:\n' || context || e'\n\nВопрос: ' || text AS user_prompt,
    if(ids IS NULL, 'Не найдено подходящих заметок для ответа.', NULL) AS fallback
FROM asked_questions
LEFT JOIN (
    SELECT message_id, list(note_id ORDER BY rank) AS ids,
        string_agg(text, e'\n\n' ORDER BY rank) AS context
    FROM hashed_text_search JOIN current_notes USING (note_id)
    WHERE rank <= 5 AND score > 0.4
    GROUP BY message_id
) USING (message_id)
