-- uses: current_orders, current_products, current_warehouses
-- omits: movementkey
SELECT
    stock_date AS datevalue, product_id AS productid, warehouse_id AS sourcewarehouseid,
    destination_warehouse_id AS destinationwarehouseid, quantity_moved AS quantitymoved
FROM stage_stock
WHERE record_type = 'move'
    AND product_id IN (SELECT product_id FROM current_products)
    AND warehouse_id IN (SELECT warehouse_id FROM current_warehouses)
    AND destination_warehouse_id IN (SELECT warehouse_id FROM current_warehouses)
    AND stock_date IN (SELECT order_date FROM current_orders)
