-- uses: current_orders, current_products, current_clients
SELECT
    (3 - grouping(month) - grouping(category) - grouping(region))::INTEGER AS level,
    month, category, region, count(*) AS orders, count(DISTINCT client_id) AS clients,
    sum(quantity)::BIGINT AS quantity,
    sum(quantity * price::DECIMAL(20, 2))::DECIMAL(30, 2) AS revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month FROM current_orders)
JOIN current_products USING (product_id)
JOIN current_clients USING (client_id)
GROUP BY ROLLUP (month, category, region)
HAVING count(*) > 0
