-- uses: current_orders, current_products, current_clients, product_warehouse_links
-- omits: saleskey
SELECT
    order_id AS orderid, warehouse_id AS warehouseid, order_date AS datevalue,
    product_id AS productid, client_id AS clientid,
    (quantity * price::DECIMAL(20, 2))::DECIMAL(20, 2) AS salesamount, quantity
FROM current_orders
JOIN current_products USING (product_id)
JOIN current_clients USING (client_id)
JOIN product_warehouse_links USING (product_id)
