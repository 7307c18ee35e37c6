-- uses: run_dates, request_fact, requests_after_calls, people_after_calls
WITH facts AS (
    SELECT * EXCLUDE (loaded_on) FROM request_fact
    UNION ALL
    SELECT * EXCLUDE (last_call_id)
    FROM requests_after_calls ANTI JOIN request_fact USING (request_id)
), known (mart, entity_id) AS (
    SELECT person_type, person_id FROM care_people
    UNION SELECT person_type, person_id FROM people_after_calls
), report AS (
    SELECT max(run_date) + 1 AS report_date
    FROM (FROM run_dates UNION SELECT called_at::DATE FROM api_calls)
)
SELECT
    mart, entity_id, report_date,
    count(*) AS total_requests, avg(service_cost) AS avg_service_cost,
    max(service_cost) AS max_service_cost, min(service_cost) AS min_service_cost,
    sum(service_cost)::DECIMAL(20, 2) AS total_revenue
FROM (
    SELECT 'client' AS mart, client_id AS entity_id, * FROM facts
    UNION ALL SELECT 'nurse', nurse_id, * FROM facts
)
JOIN known USING (mart, entity_id)
JOIN report ON service_date <= report_date
GROUP BY ALL
