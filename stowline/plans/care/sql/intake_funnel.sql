-- uses: form_messages
SELECT
    month, count(DISTINCT run) AS attempts, count(DISTINCT chat_id) AS chats,
    count(DISTINCT name_at) AS gave_name, count(DISTINCT phone_at) AS gave_phone,
    count(DISTINCT region_at) AS gave_region, count(DISTINCT service_at) AS completed,
    count(*) FILTER (is_answer AND message_id > name_at AND (message_id < phone_at) IS NOT FALSE)
        AS refused_phones,
    count(*) FILTER (is_answer AND message_id > phone_at AND (message_id < region_at) IS NOT FALSE)
        AS refused_regions
FROM form_messages
JOIN (
    SELECT message_id AS run, date_trunc('month', sent_at)::DATE AS month FROM dialog_messages
) USING (run)
WHERE NOT timed
GROUP BY month
