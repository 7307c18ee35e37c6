-- Usable products, normalised. `place` ranks an id's raw rows within a delivery, winner first.
SELECT
    product_id,
    array_to_string(list_transform(
        regexp_extract_all(s.name, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'),
        lambda run: upper(run[1]) || lower(run[2:])), '') AS name,
    coalesce(nullif(lower(trim(s.category, ' ')), ''), 'Unknown') AS category,
    price,
    batch_date,
    row_number() OVER (
        PARTITION BY product_id, batch_date ORDER BY s.name DESC, s.category DESC, price DESC
    ) AS place
FROM stage_products s
WHERE price >= 0 AND s.name IS NOT NULL AND s.category IS NOT NULL
