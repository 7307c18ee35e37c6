-- uses: request_fact, client_history, nurse_history
SELECT
    date_trunc('month', service_date)::DATE AS month, c.region_id, specialization,
    count(*) AS total_requests, sum(service_cost)::DECIMAL(20, 2) AS total_revenue
FROM request_fact f
ASOF LEFT JOIN client_history c ON f.client_id = c.client_id AND service_date >= c.start_date
ASOF LEFT JOIN nurse_history n ON f.nurse_id = n.nurse_id AND service_date >= n.start_date
WHERE service_date IS NOT NULL
GROUP BY ALL
