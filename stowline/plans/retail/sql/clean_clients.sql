-- uses: usable_clients
SELECT
    client_id, name, email, phone, region,
    batch_date::TIMESTAMP AS start_date, '9999-12-31 23:59:59' AS end_date,
    batch_date::TIMESTAMP AS load_date, 'stage' AS record_source
FROM usable_clients
