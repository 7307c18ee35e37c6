-- Each message to the intake bot, with what it means in a dialog.
SELECT DISTINCT
    chat_id, message_id, sent_at,
    regexp_replace(text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS answer,
    text = 'Отправить заявку' AS is_opening,
    NOT is_opening AND NOT regexp_matches(answer, '^/(start|new_request)([\pZ\t-\r\x85]|$)')
        AS is_answer,
    if(regexp_full_match(answer, '\+[0-9]+'), answer, NULL) AS phone,
    if(regexp_full_match(answer, '\+?[0-9]+'), nullif(try_cast(answer AS BIGINT), 0), NULL)
        AS region_id
FROM chat_messages
WHERE bot = 'care'
