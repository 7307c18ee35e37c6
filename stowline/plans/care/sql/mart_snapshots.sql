-- uses: run_dates, request_fact
SELECT
    mart, entity_id, run_date AS report_date,
    count(*) AS total_requests, avg(service_cost) AS avg_service_cost,
    max(service_cost) AS max_service_cost, min(service_cost) AS min_service_cost,
    sum(service_cost)::DECIMAL(20, 2) AS total_revenue
FROM (
    SELECT 'client' AS mart, client_id AS entity_id, * FROM request_fact
    UNION ALL SELECT 'nurse', nurse_id, * FROM request_fact
)
JOIN run_dates ON loaded_on <= run_date AND service_date <= run_date
WHERE EXISTS (
    FROM care_people WHERE person_type = mart AND person_id = entity_id AND extract_date <= run_date
)
GROUP BY ALL
