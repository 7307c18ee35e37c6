-- uses: validated_payloads
SELECT DISTINCT calls.*, CASE
    WHEN calls.entity NOT IN ('clients', 'nurses', 'requests') THEN 'unknown_entity'
    WHEN http_method NOT IN ('POST', 'PUT', 'DELETE') THEN 'unknown_method'
    WHEN http_method IN ('PUT', 'DELETE') AND target_id IS NULL THEN 'missing_target'
    WHEN NOT accepted THEN 'invalid_body'
END AS reason, bad_fields
FROM api_calls calls LEFT JOIN validated_payloads USING (call_id)
WHERE reason IS NOT NULL
