-- uses: current_orders, current_products, current_warehouses
-- omits: inventorykey
SELECT
    stock_date AS datevalue, product_id AS productid, warehouse_id AS warehouseid,
    quantity_on_hand AS quantityonhand, quantity_reserved AS quantityreserved
FROM stage_stock
WHERE record_type = 'count'
    AND product_id IN (SELECT product_id FROM current_products)
    AND warehouse_id IN (SELECT warehouse_id FROM current_warehouses)
    AND stock_date IN (SELECT order_date FROM current_orders)
