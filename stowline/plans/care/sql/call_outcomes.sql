-- uses: validated_payloads, extracted_ids
WITH calls AS (
    SELECT DISTINCT
        call_id, c.entity, http_method, target_id,
        (c.entity IN ('clients', 'nurses', 'requests') AND CASE http_method
            WHEN 'POST' THEN accepted
            WHEN 'PUT' THEN accepted AND target_id IS NOT NULL
            WHEN 'DELETE' THEN target_id IS NOT NULL
        END) IS TRUE AS valid
    FROM api_calls c LEFT JOIN validated_payloads USING (call_id)
), created AS (
    SELECT
        call_id, entity, 'created' AS outcome,
        row_number() OVER (PARTITION BY entity ORDER BY call_id)
            + (SELECT coalesce(max(id), 0) FROM extracted_ids x WHERE x.entity = c.entity) AS row_id
    FROM calls c
    WHERE valid AND http_method = 'POST'
), targeted AS (
    SELECT
        *,
        EXISTS (FROM extracted_ids x WHERE is_latest AND x.entity = c.entity AND id = target_id)
        OR EXISTS (
            FROM created n
            WHERE n.entity = c.entity AND row_id = target_id AND n.call_id < c.call_id
        ) AS born
    FROM calls c
    WHERE valid AND http_method <> 'POST'
)
SELECT * FROM created
UNION ALL
SELECT call_id, entity, 'invalid', NULL FROM calls WHERE NOT valid
UNION ALL
SELECT call_id, entity, CASE
    WHEN NOT born OR bool_or(born AND http_method = 'DELETE') OVER (
        PARTITION BY entity, target_id ORDER BY call_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) THEN 'not_found'
    WHEN http_method = 'PUT' THEN 'updated'
    ELSE 'deleted'
END, target_id
FROM targeted
