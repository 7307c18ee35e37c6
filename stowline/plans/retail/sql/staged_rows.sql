-- The raw rows of all four stage tables, each as one text.
SELECT 'stage_clients' AS table_name, batch_date, client_id AS id, to_json(s)::VARCHAR AS whole
FROM stage_clients s
UNION ALL
SELECT 'stage_products', batch_date, product_id, to_json(s)::VARCHAR FROM stage_products s
UNION ALL
SELECT 'stage_warehouses', batch_date, warehouse_id, to_json(s)::VARCHAR FROM stage_warehouses s
UNION ALL
SELECT 'stage_orders', batch_date, order_id, to_json(s)::VARCHAR FROM stage_orders s
