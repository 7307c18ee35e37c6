-- uses: current_orders
SELECT
    row_number() OVER (ORDER BY min(first_came), order_date) AS datekey,
    order_date AS datevalue, day(order_date)::INTEGER AS day,
    month(order_date)::INTEGER AS month, year(order_date)::INTEGER AS year
FROM current_orders
GROUP BY order_date
