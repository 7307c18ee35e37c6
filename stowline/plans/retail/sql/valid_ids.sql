-- uses: usable_clients, usable_products, usable_warehouses, usable_orders
SELECT * FROM (
    SELECT 'clients' AS entity, client_id AS id, batch_date FROM usable_clients
    UNION ALL SELECT 'products' AS entity, product_id AS id, batch_date FROM usable_products
    UNION ALL SELECT 'warehouses' AS entity, warehouse_id AS id, batch_date FROM usable_warehouses
    UNION ALL SELECT 'orders' AS entity, order_id AS id, batch_date FROM usable_orders
)
WHERE id IS NOT NULL
