SELECT min(position) AS first_position, order_id, count(*) AS row_count
FROM (
    SELECT order_id, row_number() OVER (ORDER BY order_id NULLS LAST) AS position FROM stage_orders
)
GROUP BY order_id
