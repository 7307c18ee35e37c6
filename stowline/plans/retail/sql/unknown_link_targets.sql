-- uses: order_links, hubs
SELECT
    link_name, linked_id, count(DISTINCT order_id) AS orders, min(order_id) AS first_order_id,
    min(load_date) AS first_load_date
FROM order_links
WHERE NOT EXISTS (
    FROM hubs WHERE hub = replace(link_name, 'link_order', 'hub') || 's' AND business_id = linked_id
)
GROUP BY ALL
