-- uses: usable_orders
SELECT
    order_id, client_id, product_id, order_date,
    batch_date::TIMESTAMP AS start_date, '9999-12-31 23:59:59' AS end_date,
    batch_date::TIMESTAMP AS load_date, 'stage' AS record_source
FROM usable_orders
