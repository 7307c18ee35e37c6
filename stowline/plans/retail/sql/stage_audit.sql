-- uses: staged_rows, valid_ids, repeated_keys
SELECT
    table_name, stage_rows, null_id_rows, stage_rows - null_id_rows - valid_rows AS invalid_rows,
    valid_rows, repeated_ids, hub_rows, ids - hub_rows AS lost_ids
FROM (SELECT 'stage_' || unnest(['clients', 'products', 'warehouses', 'orders']) AS table_name) t,
    LATERAL (
        SELECT count(*) AS stage_rows, count(*) - count(id) AS null_id_rows,
            count(DISTINCT id) AS ids
        FROM staged_rows s WHERE s.table_name = t.table_name
    ),
    LATERAL (
        SELECT count(*) AS valid_rows, count(DISTINCT id) AS hub_rows
        FROM valid_ids WHERE 'stage_' || entity = t.table_name
    ),
    LATERAL (
        SELECT count(DISTINCT business_id) AS repeated_ids
        FROM repeated_keys r WHERE r.table_name = t.table_name
    )
