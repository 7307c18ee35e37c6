-- uses: inventory_fact, movement_fact
WITH counts AS (
    SELECT
        productid, warehouseid, datevalue AS counted_on, quantityonhand AS on_hand,
        coalesce(quantityreserved, 0) AS reserved
    FROM inventory_fact
    WHERE quantityonhand IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY productid, warehouseid ORDER BY counted_on DESC, on_hand DESC, reserved DESC
    )
)
SELECT *, on_hand::BIGINT - reserved + moved_in - moved_out AS available
FROM counts c,
    LATERAL (
        SELECT coalesce(sum(quantitymoved), 0)::BIGINT AS moved_in FROM movement_fact m
        WHERE m.productid = c.productid AND destinationwarehouseid = warehouseid
            AND datevalue > counted_on
    ),
    LATERAL (
        SELECT coalesce(sum(quantitymoved), 0)::BIGINT AS moved_out FROM movement_fact m
        WHERE m.productid = c.productid AND sourcewarehouseid = warehouseid
            AND datevalue > counted_on
    )
