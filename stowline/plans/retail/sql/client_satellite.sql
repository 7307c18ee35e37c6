-- uses: usable_clients
SELECT
    client_id, name, email, phone, region, start_date,
    coalesce(
        lead(start_date::VARCHAR) OVER (PARTITION BY client_id ORDER BY start_date),
        '9999-12-31 23:59:59'
    ) AS end_date,
    start_date AS load_date, 'stage' AS record_source
FROM (
    SELECT *, batch_date::TIMESTAMP AS start_date, row(name, email, phone, region) AS tracked
    FROM usable_clients
    WHERE place = 1 AND client_id IS NOT NULL
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY client_id ORDER BY batch_date)
)
