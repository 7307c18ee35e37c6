-- uses: movement_fact, current_products
WITH flows AS (
    SELECT
        date_trunc('month', datevalue)::DATE AS month, sourcewarehouseid, destinationwarehouseid,
        count(*) AS moves, count(DISTINCT productid) AS products,
        coalesce(sum(quantitymoved), 0)::BIGINT AS quantity,
        coalesce(sum(quantitymoved * price::DECIMAL(20, 2)), 0)::DECIMAL(30, 2) AS goods_value
    FROM movement_fact JOIN current_products ON product_id = productid
    WHERE sourcewarehouseid <> destinationwarehouseid
    GROUP BY ALL
)
SELECT f.*, f.quantity - coalesce(back.quantity, 0) AS net_quantity
FROM flows f
LEFT JOIN flows back ON back.month = f.month
    AND back.sourcewarehouseid = f.destinationwarehouseid
    AND back.destinationwarehouseid = f.sourcewarehouseid
