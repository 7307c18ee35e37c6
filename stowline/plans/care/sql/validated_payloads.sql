-- DuckDB's JSON reader tolerates trailing commas and NaN, so those are ruled out by pattern.
WITH bodies AS (
    SELECT DISTINCT call_id, entity, CASE
        WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN body
    END AS body
    FROM api_calls
    WHERE http_method IN ('POST', 'PUT') AND entity IN ('clients', 'nurses', 'requests')
), written AS (
    SELECT call_id, f.key AS field, f.type AS kind, f.value ->> '$' AS text
    FROM bodies, json_each(body) f
    QUALIFY f.id = max(f.id) OVER (PARTITION BY call_id, f.key)
), required AS (
    SELECT call_id, entity, body, unnest(CASE entity
        WHEN 'clients' THEN ['name', 'phone', 'region_id']
        WHEN 'nurses' THEN ['name', 'specialization', 'region_id']
        ELSE ['client_id', 'nurse_id', 'service_date', 'status', 'service_cost']
    END) AS field
    FROM bodies
), checked AS (
    SELECT *, CASE
        WHEN ends_with(field, '_id')
            THEN regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN field = 'service_date'
            THEN length(text) = 10 AND try_cast(text AS DATE)::VARCHAR = text
        WHEN field = 'service_cost'
            THEN regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                AND try_cast(text AS DECIMAL(10, 2)) IS NOT NULL
        ELSE kind = 'VARCHAR'
    END IS TRUE AS sound
    FROM required LEFT JOIN written USING (call_id, field)
), payloads AS (
    SELECT
        call_id, entity, bool_and(sound) AS accepted,
        if(body IS NULL, 'body', string_agg(field, ',' ORDER BY field) FILTER (NOT sound))
            AS bad_fields,
        if(bool_and(sound), map(list(field), list(text)), NULL) AS v
    FROM checked
    GROUP BY call_id, entity, body
)
SELECT
    call_id, entity, accepted, bad_fields, v['name'] AS name, v['phone'] AS phone,
    v['specialization'] AS specialization, v['region_id']::BIGINT AS region_id,
    v['client_id']::BIGINT AS client_id, v['nurse_id']::BIGINT AS nurse_id,
    v['service_date']::DATE AS service_date, v['status'] AS status,
    v['service_cost']::DECIMAL(10, 2) AS service_cost
FROM payloads
