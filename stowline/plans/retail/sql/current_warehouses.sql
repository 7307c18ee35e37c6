-- uses: usable_warehouses
SELECT *, min(batch_date) OVER (PARTITION BY warehouse_id) AS first_came
FROM usable_warehouses
WHERE place = 1
QUALIFY batch_date = max(batch_date) OVER (PARTITION BY warehouse_id)
