-- uses: best_notes
SELECT
    threshold, (SELECT count(*) FROM asked_questions) AS questions,
    count(DISTINCT message_id) AS answered, count(note_id) AS hits,
    count(DISTINCT note_id) AS notes_used, coalesce(sum(length(text)), 0)::BIGINT AS context_chars
FROM (SELECT unnest([0.35, 0.40, 0.50]) AS threshold)
LEFT JOIN (best_notes JOIN current_notes USING (note_id)) ON score > threshold
GROUP BY threshold
