-- uses: title_lookups
SELECT
    row_number() OVER (ORDER BY min(message_id)) AS book_id, title,
    min(message_id) AS first_message_id, count(*) AS lookups
FROM title_lookups
GROUP BY title
