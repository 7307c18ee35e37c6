SELECT DISTINCT * EXCLUDE (extract_date), extract_date AS loaded_on
FROM care_requests
QUALIFY extract_date = min(extract_date) OVER (PARTITION BY request_id)
