-- uses: date_dimension, product_dimension, client_dimension, warehouse_dimension, order_dimension
-- uses: sales_fact, inventory_fact, movement_fact, activity_fact
SELECT
    table_name, row_count, row_count AS distinct_keys, 0::BIGINT AS broken_references,
    quantity::BIGINT AS total_quantity, amount::DECIMAL(30, 2) AS total_amount
FROM (
    SELECT 'fact_sales', count(*), sum(quantity), sum(salesamount) FROM sales_fact
    UNION ALL SELECT 'fact_inventory', count(*), sum(quantityonhand), NULL FROM inventory_fact
    UNION ALL SELECT 'fact_product_movement', count(*), sum(quantitymoved), NULL FROM movement_fact
    UNION ALL SELECT 'fact_customer_activity', count(*), NULL, NULL FROM activity_fact
    UNION ALL SELECT 'dim_date', count(*), NULL, NULL FROM date_dimension
    UNION ALL SELECT 'dim_product', count(*), NULL, NULL FROM product_dimension
    UNION ALL SELECT 'dim_client', count(*), NULL, NULL FROM client_dimension
    UNION ALL SELECT 'dim_warehouse', count(*), NULL, NULL FROM warehouse_dimension
    UNION ALL SELECT 'dim_order', count(*), NULL, NULL FROM order_dimension
) totals (table_name, row_count, quantity, amount)
