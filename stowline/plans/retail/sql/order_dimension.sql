-- uses: current_orders
SELECT
    row_number() OVER (ORDER BY first_came, order_id) AS orderkey,
    order_id AS orderid, order_date AS orderdate
FROM current_orders
