-- uses: run_dates, request_fact
WITH runs AS (SELECT max(run_date) AS report_date, unnest([1, 2]) AS run_no FROM run_dates)
SELECT
    client_id, report_date, run_no,
    count(*) AS total_requests, avg(service_cost) AS avg_service_cost,
    max(service_cost) AS max_service_cost, min(service_cost) AS min_service_cost,
    sum(service_cost)::DECIMAL(20, 2) AS total_revenue
FROM request_fact
JOIN runs ON service_date <= report_date AND (run_no = 2 OR loaded_on < report_date)
WHERE EXISTS (
    FROM care_people
    WHERE person_type = 'client' AND person_id = client_id
        AND (run_no = 2 OR extract_date < report_date)
)
GROUP BY client_id, report_date, run_no
QUALIFY run_no = min(run_no) OVER (PARTITION BY client_id)
