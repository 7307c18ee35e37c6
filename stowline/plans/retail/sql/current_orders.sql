-- uses: usable_orders
SELECT *, min(batch_date) OVER (PARTITION BY order_id) AS first_came
FROM usable_orders
WHERE place = 1
QUALIFY batch_date = max(batch_date) OVER (PARTITION BY order_id)
