SELECT * FROM stage_clients
