SELECT
    client_id, name, NULL::VARCHAR AS email, NULL::VARCHAR AS phone, region,
    batch_date::TIMESTAMP AS start_date, '9999-12-31 23:59:59' AS end_date,
    batch_date::TIMESTAMP AS load_date, 'stage' AS record_source
FROM stage_clients
WHERE client_id IS NOT NULL
