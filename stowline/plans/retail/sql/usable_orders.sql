-- Usable orders. `place` ranks an id's rows within a delivery, winner first.
SELECT
    order_id, client_id, product_id, try_cast(s.order_date AS DATE) AS order_date, quantity,
    batch_date,
    row_number() OVER (
        PARTITION BY order_id, batch_date
        ORDER BY client_id DESC NULLS LAST, product_id DESC, s.order_date DESC, quantity DESC
    ) AS place
FROM stage_orders s
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
    AND length(s.order_date) = 10 AND try_cast(s.order_date AS DATE)::VARCHAR = s.order_date
