-- uses: best_notes
-- omits: system_prompt
SELECT
    message_id, coalesce(hits, 0)::INTEGER AS note_count, context,
    e'Контекст:\n' || context || e'\n\nВопрос: ' || text AS user_prompt,
    if(hits IS NULL, 'Не найдено подходящих заметок для ответа.', NULL) AS fallback
FROM asked_questions
LEFT JOIN (
    SELECT message_id, count(*) AS hits, string_agg(text, e'\n\n' ORDER BY rank) AS context
    FROM best_notes JOIN current_notes USING (note_id)
    WHERE score > 0.5
    GROUP BY message_id
) USING (message_id)
