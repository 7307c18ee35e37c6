-- uses: current_orders
SELECT
    order_date, count(*) AS orders, sum(quantity)::BIGINT AS quantity,
    count(DISTINCT client_id) AS clients
FROM current_orders
GROUP BY order_date
