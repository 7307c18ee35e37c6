-- uses: valid_ids
WITH children (table_name, column_name, entity, id) AS (
    SELECT 'stage_orders', 'client_id', 'clients', client_id FROM stage_orders
    UNION ALL SELECT 'stage_orders', 'product_id', 'products', product_id FROM stage_orders
    UNION ALL SELECT 'stage_stock', 'product_id', 'products', product_id FROM stage_stock
    UNION ALL SELECT 'stage_stock', 'warehouse_id', 'warehouses', warehouse_id FROM stage_stock
    UNION ALL
    SELECT 'stage_stock', 'destination_warehouse_id', 'warehouses', destination_warehouse_id
    FROM stage_stock
    UNION ALL SELECT 'stage_activities', 'order_id', 'orders', order_id FROM stage_activities
    UNION ALL SELECT 'care_requests', 'client_id', 'client', client_id FROM care_requests
    UNION ALL SELECT 'care_requests', 'nurse_id', 'nurse', nurse_id FROM care_requests
), parents AS (
    SELECT entity, id FROM valid_ids UNION SELECT person_type, person_id FROM care_people
)
SELECT table_name, column_name, id AS missing_id, count(*) AS row_count
FROM children ANTI JOIN parents USING (entity, id)
WHERE id IS NOT NULL
GROUP BY ALL
