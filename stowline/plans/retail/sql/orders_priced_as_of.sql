-- uses: current_orders, product_satellite
SELECT
    order_id, order_date, o.product_id, quantity, past.price AS price_then, now.price AS price_now,
    (quantity * past.price::DECIMAL(20, 2))::DECIMAL(20, 2) AS amount_then,
    (quantity * (now.price - past.price)::DECIMAL(20, 2))::DECIMAL(20, 2) AS restatement
FROM current_orders o
ASOF LEFT JOIN product_satellite past
    ON o.product_id = past.product_id AND order_date::TIMESTAMP >= past.start_date
LEFT JOIN product_satellite now
    ON o.product_id = now.product_id AND now.end_date = '9999-12-31 23:59:59'
