SELECT region_id, NULL::VARCHAR AS region_name, min(extract_date) AS loaded_on
FROM care_people
WHERE person_type IN ('client', 'nurse') AND region_id IS NOT NULL
GROUP BY region_id
