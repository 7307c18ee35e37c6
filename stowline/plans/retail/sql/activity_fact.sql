-- uses: current_orders, current_clients
-- omits: activitykey
SELECT
    activity_date AS datevalue, client_id AS clientid, order_id AS orderid,
    activity_type AS activitytype, activity_details AS activitydetails
FROM stage_activities
JOIN current_orders USING (order_id)
JOIN current_clients USING (client_id)
WHERE activity_date IN (SELECT order_date FROM current_orders)
