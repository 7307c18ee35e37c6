SELECT * FROM (
    SELECT 'stage_clients' AS table_name, client_id AS row_id, batch_date, unnest([
        if(client_id IS NULL, 'id_null', NULL),
        if(len(regexp_extract_all(phone, '[0-9]')) <> 11, 'phone_length', NULL)
    ]) AS rule
    FROM stage_clients
    UNION ALL
    SELECT 'stage_products', product_id, batch_date, unnest([
        if(product_id IS NULL, 'id_null', NULL),
        if(name IS NULL, 'name_null', NULL),
        if(category IS NULL, 'category_null', NULL),
        if(price IS NULL, 'price_null', NULL),
        if(price < 0, 'price_negative', NULL)
    ])
    FROM stage_products
    UNION ALL
    SELECT 'stage_warehouses', warehouse_id, batch_date, unnest([
        if(warehouse_id IS NULL, 'id_null', NULL),
        if(capacity > 0, NULL, 'capacity_invalid')
    ])
    FROM stage_warehouses
    UNION ALL
    SELECT 'stage_orders', order_id, batch_date, unnest([
        if(order_id IS NULL, 'id_null', NULL),
        if(product_id IS NULL, 'product_null', NULL),
        if(length(order_date) = 10 AND try_cast(order_date AS DATE)::VARCHAR = order_date,
            NULL, 'date_invalid'),
        if(quantity > 0, NULL, 'quantity_invalid')
    ])
    FROM stage_orders
)
WHERE rule IS NOT NULL
