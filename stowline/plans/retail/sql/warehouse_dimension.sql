-- uses: current_warehouses
SELECT
    row_number() OVER (ORDER BY first_came, warehouse_id) AS warehousekey,
    warehouse_id AS warehouseid, region
FROM current_warehouses
