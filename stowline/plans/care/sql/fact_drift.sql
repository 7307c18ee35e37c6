-- uses: request_fact
SELECT * FROM (
    SELECT
        f.request_id,
        if(s.request_id IS NULL, 'deleted', 'edited') AS drift,
        if(s.request_id IS NULL, NULL, concat_ws(
            ',',
            if(f.client_id IS DISTINCT FROM s.client_id, 'client_id', NULL),
            if(f.nurse_id IS DISTINCT FROM s.nurse_id, 'nurse_id', NULL),
            if(f.service_date IS DISTINCT FROM s.service_date, 'service_date', NULL),
            if(f.status IS DISTINCT FROM s.status, 'status', NULL),
            if(f.service_cost IS DISTINCT FROM s.service_cost, 'service_cost', NULL)
        )) AS changed_columns,
        f.service_cost AS fact_cost,
        s.service_cost AS stage_cost,
        coalesce(s.service_cost, 0.00) - coalesce(f.service_cost, 0.00) AS cost_gap
    FROM request_fact f
    LEFT JOIN (
        SELECT DISTINCT * FROM care_requests QUALIFY extract_date = max(extract_date) OVER ()
    ) s ON s.request_id = f.request_id
)
WHERE changed_columns IS DISTINCT FROM ''
