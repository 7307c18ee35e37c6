-- Every extracted id, and whether its row is in its table's latest extract.
SELECT person_type || 's' AS entity, person_id AS id,
    extract_date = max(extract_date) OVER () AS is_latest
FROM care_people
UNION
SELECT 'requests', request_id, extract_date = max(extract_date) OVER () FROM care_requests
