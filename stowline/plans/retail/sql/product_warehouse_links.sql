-- uses: current_products, current_warehouses
SELECT product_id, warehouse_id, assignment_rank, 'stage' AS record_source
FROM (
    SELECT product_id, row_number() OVER (ORDER BY product_id) AS assignment_rank
    FROM current_products
)
JOIN current_warehouses ON assignment_rank <= capacity
