-- uses: title_lookups
SELECT
    title,
    'https://films.example/s/type/film/list/1/find/'
        || replace(url_encode(title), '%2F', '/') || '/' AS url,
    count(fetch_id) AS failed_fetches
FROM (SELECT DISTINCT title FROM title_lookups)
LEFT JOIN search_pages ON book_title = title
GROUP BY title
HAVING count(*) FILTER (status = 200) = 0
