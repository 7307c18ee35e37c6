WITH tokens AS (
    SELECT doc_id, md5(unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+'))) AS digest
    FROM documents
), sums AS (
    SELECT
        doc_id, ('0x' || digest[1:2])::BIGINT AS slot, count(*) AS occurrences,
        sum(1 - 2 * (('0x' || digest[3:4])::INTEGER % 2))::DOUBLE AS total
    FROM tokens
    GROUP BY ALL
), sparse AS (
    SELECT
        doc_id, sum(occurrences)::BIGINT AS occurrences, sqrt(sum(total * total)) AS size,
        map(list(slot), list(total)) AS totals
    FROM sums
    GROUP BY doc_id
)
SELECT
    doc_id, coalesce(occurrences, 0) AS token_count,
    if(size > 0, list_transform(range(256), lambda i: coalesce(totals[i], 0) / size), NULL)
        AS embedding
FROM documents LEFT JOIN sparse USING (doc_id)
