-- uses: usable_products
SELECT *, min(batch_date) OVER (PARTITION BY product_id) AS first_came
FROM usable_products
WHERE place = 1 AND product_id IS NOT NULL
QUALIFY batch_date = max(batch_date) OVER (PARTITION BY product_id)
