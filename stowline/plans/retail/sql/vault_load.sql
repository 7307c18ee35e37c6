-- uses: hubs, order_links, product_warehouse_links, staged_rows
-- uses: client_satellite, product_satellite, warehouse_satellite, order_satellite
WITH stored AS (
    SELECT hub AS table_name, load_date, NULL::VARCHAR AS end_date FROM hubs
    UNION ALL SELECT link_name, load_date, NULL FROM order_links
    UNION ALL SELECT 'sat_clients', load_date, end_date FROM client_satellite
    UNION ALL SELECT 'sat_products', load_date, end_date FROM product_satellite
    UNION ALL SELECT 'sat_warehouses', load_date, end_date FROM warehouse_satellite
    UNION ALL SELECT 'sat_orders', load_date, end_date FROM order_satellite
    UNION ALL
    SELECT 'link_product_warehouse', (SELECT max(batch_date) FROM staged_rows), NULL
    FROM product_warehouse_links
), added AS (
    SELECT table_name, load_date::DATE AS batch_date, count(*) AS added_rows
    FROM stored GROUP BY ALL
), closed AS (
    SELECT table_name, end_date::DATE AS batch_date, count(*) AS versions FROM stored GROUP BY ALL
)
SELECT
    table_name, batch_date, added_rows, coalesce(versions, 0) AS closed_rows,
    (sum(added_rows) OVER (PARTITION BY table_name ORDER BY batch_date))::BIGINT AS total_rows
FROM added LEFT JOIN closed USING (table_name, batch_date)
