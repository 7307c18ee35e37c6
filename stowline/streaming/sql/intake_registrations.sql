-- uses: intake_forms, extracted_ids
SELECT
    message_id, chat_id,
    n + (SELECT coalesce(max(id), 0) FROM extracted_ids WHERE entity = 'clients') AS client_id,
    n + (SELECT coalesce(max(id), 0) FROM extracted_ids WHERE entity = 'requests') AS request_id,
    name, phone, region_id, 0::BIGINT AS nurse_id, completed_at::DATE AS service_date,
    'Pending' AS status, 0::DECIMAL(10, 2) AS service_cost
FROM (SELECT *, row_number() OVER (ORDER BY message_id) AS n FROM intake_forms)
