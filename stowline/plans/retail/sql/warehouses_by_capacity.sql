-- uses: current_warehouses
SELECT
    warehouse_id, raw_region AS region, capacity::INTEGER AS capacity,
    row_number() OVER (ORDER BY capacity DESC, warehouse_id) AS capacity_rank
FROM current_warehouses
