-- uses: form_messages
SELECT
    service_at AS message_id, chat_id, run AS opened_by,
    max(sent_at) FILTER (m.message_id = service_at) AS completed_at,
    max(answer) FILTER (m.message_id = name_at) AS name,
    max(m.phone) FILTER (m.message_id = phone_at) AS phone,
    max(m.region_id) FILTER (m.message_id = region_at) AS region_id,
    max(answer) FILTER (m.message_id = service_at) AS service_description
FROM form_messages m
WHERE NOT timed AND service_at IS NOT NULL
GROUP BY service_at, chat_id, run
