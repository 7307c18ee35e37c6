-- uses: current_orders, current_products, current_clients, activity_fact
SELECT
    client_id, count(order_id) AS orders, count(DISTINCT product_id) AS products,
    coalesce(sum(quantity * price::DECIMAL(20, 2)), 0)::DECIMAL(30, 2) AS revenue,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    (SELECT count(*) FROM activity_fact WHERE clientid = client_id) AS activities,
    (SELECT max(datevalue) FROM activity_fact WHERE clientid = client_id) AS last_activity_date
FROM current_clients
LEFT JOIN (current_orders JOIN current_products USING (product_id)) USING (client_id)
GROUP BY client_id
