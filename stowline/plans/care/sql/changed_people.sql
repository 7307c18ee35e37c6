SELECT * FROM (
    SELECT person_type, person_id, extract_date, concat_ws(
        ',',
        if(name IS DISTINCT FROM lag(name) OVER w, 'name', NULL),
        if(person_type = 'client' AND phone IS DISTINCT FROM lag(phone) OVER w, 'phone', NULL),
        if(person_type = 'nurse' AND specialization IS DISTINCT FROM lag(specialization) OVER w,
            'specialization', NULL),
        if(region_id IS DISTINCT FROM lag(region_id) OVER w, 'region_id', NULL)
    ) AS changed_columns
    FROM (SELECT DISTINCT * FROM care_people WHERE person_type IN ('client', 'nurse'))
    WINDOW w AS (PARTITION BY person_type, person_id ORDER BY extract_date)
    QUALIFY row_number() OVER w > 1
)
WHERE changed_columns <> ''
