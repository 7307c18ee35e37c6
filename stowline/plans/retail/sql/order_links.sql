-- uses: usable_orders
SELECT
    link_name, order_id, linked_id,
    min(batch_date)::TIMESTAMP AS load_date, 'stage' AS record_source
FROM (
    SELECT 'link_order_product' AS link_name, product_id AS linked_id, * FROM usable_orders
    UNION ALL
    SELECT 'link_order_client', client_id, * FROM usable_orders WHERE client_id IS NOT NULL
)
GROUP BY link_name, order_id, linked_id
