-- uses: order_dimension, order_satellite, order_links, sales_fact, activity_fact
SELECT
    orderid,
    (SELECT count(*) FROM order_satellite s WHERE s.order_id = orderid) AS versions,
    (SELECT count(*) FROM order_links l WHERE l.order_id = orderid) AS links,
    orderkey, orderdate,
    (SELECT client_id FROM current_clients c WHERE c.client_id = o.client_id) AS clientid,
    (SELECT product_id FROM current_products p WHERE p.product_id = o.product_id) AS productid,
    (SELECT count(*) FROM sales_fact f WHERE f.orderid = o.order_id) AS sales_rows,
    (SELECT coalesce(sum(salesamount), 0) FROM sales_fact f WHERE f.orderid = o.order_id)
        ::DECIMAL(30, 2) AS salesamount,
    (SELECT count(*) FROM activity_fact f WHERE f.orderid = o.order_id) AS activity_rows
FROM order_dimension JOIN current_orders o ON o.order_id = orderid
