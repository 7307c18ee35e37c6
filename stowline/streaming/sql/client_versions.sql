-- uses: call_outcomes, validated_payloads
WITH events AS (
    SELECT DISTINCT
        person_id AS client_id, name, phone, region_id, extract_date AS start_date, NULL AS call_id
    FROM care_people
    WHERE person_type = 'client' AND extract_date = (SELECT max(extract_date) FROM care_people)
    UNION
    SELECT row_id, name, phone, region_id, called_at::DATE, call_id
    FROM call_outcomes o JOIN validated_payloads USING (call_id) JOIN api_calls USING (call_id)
    WHERE o.entity = 'clients' AND outcome IN ('created', 'updated')
)
SELECT
    client_id, (row_number() OVER later)::INTEGER AS version_no, name, phone, region_id, start_date,
    coalesce(lead(start_date::VARCHAR) OVER later, '2999-12-31') AS end_date
FROM (
    SELECT *, row(name, phone, region_id) AS seen FROM events
    QUALIFY seen IS DISTINCT FROM
        lag(seen) OVER (PARTITION BY client_id ORDER BY call_id NULLS FIRST)
)
WINDOW later AS (PARTITION BY client_id ORDER BY call_id NULLS FIRST)
