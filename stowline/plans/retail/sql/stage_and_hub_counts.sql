-- uses: stage_audit
SELECT
    replace(table_name, 'stage_', '') AS entity,
    unnest(['stage', 'hub']) AS layer, unnest([stage_rows, hub_rows]) AS row_count
FROM stage_audit
