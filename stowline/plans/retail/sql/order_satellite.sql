-- uses: usable_orders
SELECT
    order_id, order_date, start_date,
    coalesce(
        lead(start_date::VARCHAR) OVER (PARTITION BY order_id ORDER BY start_date),
        '9999-12-31 23:59:59'
    ) AS end_date,
    start_date AS load_date, 'stage' AS record_source
FROM (
    SELECT *, batch_date::TIMESTAMP AS start_date, row(order_date) AS tracked
    FROM usable_orders
    WHERE place = 1
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY order_id ORDER BY batch_date)
)
