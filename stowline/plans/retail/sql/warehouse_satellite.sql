-- uses: usable_warehouses
SELECT
    warehouse_id, region, capacity, start_date,
    coalesce(
        lead(start_date::VARCHAR) OVER (PARTITION BY warehouse_id ORDER BY start_date),
        '9999-12-31 23:59:59'
    ) AS end_date,
    start_date AS load_date, 'stage' AS record_source
FROM (
    SELECT *, batch_date::TIMESTAMP AS start_date, row(region, capacity) AS tracked
    FROM usable_warehouses
    WHERE place = 1
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY warehouse_id ORDER BY batch_date)
)
