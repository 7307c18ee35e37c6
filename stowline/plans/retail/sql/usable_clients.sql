-- Normalised clients. `place` ranks an id's raw rows within a delivery, winner first.
SELECT
    client_id,
    array_to_string(list_transform(
        regexp_extract_all(s.name, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'),
        lambda run: upper(run[1]) || lower(run[2:])), '') AS name,
    lower(s.email) AS email,
    regexp_replace(regexp_replace(s.phone, '[^0-9]', '', 'g'), '^7', '8') AS phone,
    coalesce(s.region, 'Unknown') AS region,
    batch_date,
    row_number() OVER (
        PARTITION BY client_id, batch_date
        ORDER BY s.name DESC NULLS LAST, s.email DESC NULLS LAST,
            s.phone DESC NULLS LAST, s.region DESC NULLS LAST
    ) AS place
FROM stage_clients s
