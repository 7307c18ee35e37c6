SELECT
    person_id AS client_id, name, phone, region_id, extract_date AS start_date,
    coalesce(
        lead(extract_date::VARCHAR) OVER (PARTITION BY person_id ORDER BY extract_date),
        '2999-12-31'
    ) AS end_date
FROM (
    SELECT *, row(name, phone, region_id) AS seen
    FROM care_people
    WHERE person_type = 'client'
    QUALIFY seen IS DISTINCT FROM lag(seen) OVER (PARTITION BY person_id ORDER BY extract_date)
)
