-- uses: call_outcomes, validated_payloads
SELECT * EXCLUDE (call_id, outcome)
FROM (
    SELECT person_type, person_id, name, if(person_type = 'client', phone, NULL) AS phone,
        if(person_type = 'nurse', specialization, NULL) AS specialization, region_id,
        NULL AS call_id, 'extracted' AS outcome
    FROM care_people
    WHERE extract_date = (SELECT max(extract_date) FROM care_people)
    UNION ALL
    SELECT o.entity[:-2], row_id, name, phone, specialization, region_id, call_id, outcome
    FROM call_outcomes o LEFT JOIN validated_payloads USING (call_id)
    WHERE outcome IN ('created', 'updated', 'deleted')
)
WHERE person_type IN ('client', 'nurse')
QUALIFY outcome <> 'deleted'
    AND row_number() OVER (PARTITION BY person_type, person_id ORDER BY call_id DESC NULLS LAST) = 1
