-- uses: form_messages
SELECT * FROM (
    SELECT run AS opened_by, chat_id, CASE
        WHEN service_at IS NOT NULL THEN 'completed'
        WHEN coalesce(next_sent_at, (SELECT max(sent_at) FROM dialog_messages)) - sent_at
            > INTERVAL 30 MINUTE THEN 'expired'
        WHEN next_sent_at IS NOT NULL THEN 'restarted'
    END AS outcome, list_count([name_at, phone_at, region_at, service_at])::INTEGER AS answers
    FROM form_messages
    WHERE timed
    QUALIFY message_id = max(message_id) OVER (PARTITION BY run)
)
WHERE outcome IS NOT NULL
