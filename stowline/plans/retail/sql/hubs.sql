-- uses: valid_ids
SELECT
    'hub_' || entity AS hub, id AS business_id,
    min(batch_date)::TIMESTAMP AS load_date, 'stage' AS record_source
FROM valid_ids
GROUP BY entity, id
