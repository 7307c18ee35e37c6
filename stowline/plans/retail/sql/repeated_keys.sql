-- uses: staged_rows
SELECT
    table_name, batch_date, id AS business_id,
    count(*) AS row_count, count(DISTINCT whole) AS variants
FROM staged_rows
GROUP BY ALL
HAVING count(*) > 1
