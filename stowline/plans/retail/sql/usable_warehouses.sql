-- Usable warehouses, normalised. `place` ranks an id's raw rows within a delivery, winner first.
SELECT
    warehouse_id,
    array_to_string(list_transform(
        regexp_extract_all(s.region, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'),
        lambda run: upper(run[1]) || lower(run[2:])), '') AS region,
    s.region AS raw_region,
    capacity::DECIMAL(12, 2) AS capacity,
    batch_date,
    row_number() OVER (
        PARTITION BY warehouse_id, batch_date ORDER BY s.region DESC NULLS LAST, s.capacity DESC
    ) AS place
FROM stage_warehouses s
WHERE warehouse_id IS NOT NULL AND s.capacity > 0
