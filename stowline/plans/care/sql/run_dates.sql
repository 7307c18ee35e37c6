SELECT extract_date AS run_date FROM care_people UNION SELECT extract_date FROM care_requests
