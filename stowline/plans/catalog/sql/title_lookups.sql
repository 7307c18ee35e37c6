SELECT DISTINCT message_id, text AS title
FROM chat_messages
WHERE bot = 'books' AND text NOT LIKE '/%'
