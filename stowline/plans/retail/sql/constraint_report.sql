-- uses: usable_clients, usable_products, usable_warehouses, usable_orders
SELECT 'clients' AS entity, 'client_id' AS column_name, 'not_null' AS rule, count(*) AS violations
FROM usable_clients WHERE client_id IS NULL
UNION ALL SELECT 'products', 'product_id', 'not_null', count(*)
FROM usable_products WHERE product_id IS NULL
UNION ALL SELECT 'warehouses', 'region', 'not_null', count(*)
FROM usable_warehouses WHERE region IS NULL
UNION ALL SELECT 'orders', 'client_id', 'not_null', count(*)
FROM usable_orders WHERE client_id IS NULL
UNION ALL SELECT 'clients', 'client_id', 'unique', count(*)
FROM usable_clients WHERE client_id IS NOT NULL AND place > 1
UNION ALL SELECT 'products', 'product_id', 'unique', count(*)
FROM usable_products WHERE product_id IS NOT NULL AND place > 1
UNION ALL SELECT 'warehouses', 'warehouse_id', 'unique', count(*)
FROM usable_warehouses WHERE warehouse_id IS NOT NULL AND place > 1
UNION ALL SELECT 'orders', 'order_id', 'unique', count(*)
FROM usable_orders WHERE order_id IS NOT NULL AND place > 1
UNION ALL SELECT 'clients', 'name', 'length', count(*)
FROM usable_clients WHERE length(name) > 100
UNION ALL SELECT 'clients', 'email', 'length', count(*)
FROM usable_clients WHERE length(email) > 100
UNION ALL SELECT 'clients', 'phone', 'length', count(*)
FROM usable_clients WHERE length(phone) > 15
UNION ALL SELECT 'clients', 'region', 'length', count(*)
FROM usable_clients WHERE length(region) > 50
UNION ALL SELECT 'products', 'name', 'length', count(*)
FROM usable_products WHERE length(name) > 100
UNION ALL SELECT 'products', 'category', 'length', count(*)
FROM usable_products WHERE length(category) > 50
UNION ALL SELECT 'warehouses', 'region', 'length', count(*)
FROM usable_warehouses WHERE length(region) > 50
UNION ALL SELECT 'activities', 'activity_type', 'length', count(*)
FROM stage_activities WHERE length(activity_type) > 50
UNION ALL SELECT 'activities', 'activity_details', 'length', count(*)
FROM stage_activities WHERE length(activity_details) > 200
UNION ALL SELECT 'warehouses', 'capacity', 'precision', count(*)
FROM usable_warehouses WHERE capacity >= 100000000
