-- uses: call_outcomes, validated_payloads
SELECT * EXCLUDE (outcome)
FROM (
    SELECT * EXCLUDE (extract_date), NULL::BIGINT AS last_call_id, 'extracted' AS outcome
    FROM care_requests
    WHERE extract_date = (SELECT max(extract_date) FROM care_requests)
    UNION ALL
    SELECT row_id, client_id, nurse_id, service_date, status, service_cost, call_id, outcome
    FROM call_outcomes o LEFT JOIN validated_payloads USING (call_id)
    WHERE o.entity = 'requests' AND outcome IN ('created', 'updated', 'deleted')
)
QUALIFY outcome <> 'deleted'
    AND row_number() OVER (PARTITION BY request_id ORDER BY last_call_id DESC NULLS LAST) = 1
