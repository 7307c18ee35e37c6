SELECT
    bot, date_trunc('hour', sent_at) AS hour_start, count(*) AS messages,
    count(*) FILTER (text LIKE '/%') AS commands, count(*) - count(text) AS without_text,
    count(DISTINCT chat_id) AS chats
FROM (SELECT DISTINCT * EXCLUDE (embedding) FROM chat_messages)
GROUP BY ALL
