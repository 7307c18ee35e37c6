-- uses: current_products
SELECT
    row_number() OVER (ORDER BY first_came, product_id) AS productkey,
    product_id AS productid, name AS productname, category
FROM current_products
