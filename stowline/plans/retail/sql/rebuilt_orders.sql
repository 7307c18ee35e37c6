SELECT * EXCLUDE (client_id) FROM stage_orders
