-- uses: run_dates, client_history, nurse_history, regions, request_fact
WITH stored (table_name, added, closed) AS (
    SELECT 'dim_clients', start_date, end_date::DATE FROM client_history
    UNION ALL SELECT 'dim_nurses', start_date, end_date::DATE FROM nurse_history
    UNION ALL SELECT 'dim_regions', loaded_on, NULL FROM regions
    UNION ALL SELECT 'fact_requests', loaded_on, NULL FROM request_fact
), lines (run_date, table_name) AS (
    SELECT run_date, unnest(['dim_clients', 'dim_nurses', 'dim_regions', 'fact_requests'])
    FROM run_dates
)
SELECT
    run_date, table_name,
    count(*) FILTER (added = run_date) AS added_rows,
    count(*) FILTER (closed = run_date) AS closed_rows,
    count(*) FILTER (added <= run_date) AS total_rows
FROM lines LEFT JOIN stored USING (table_name)
GROUP BY run_date, table_name
