-- uses: current_notes, asked_questions
-- The hashed vector of each distinct note or question text.
WITH tokens AS (
    SELECT text, md5(unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+'))) AS digest
    FROM (SELECT text FROM current_notes UNION SELECT text FROM asked_questions)
), sums AS (
    SELECT
        text, ('0x' || digest[1:2])::BIGINT AS slot, count(*) AS occurrences,
        sum(1 - 2 * (('0x' || digest[3:4])::INTEGER % 2))::DOUBLE AS total
    FROM tokens
    GROUP BY ALL
), sparse AS (
    SELECT
        text, sum(occurrences)::BIGINT AS occurrences, sqrt(sum(total * total)) AS size,
        map(list(slot), list(total)) AS totals
    FROM sums
    GROUP BY text
)
SELECT text, list_transform(range(256), lambda i: coalesce(totals[i], 0) / size) AS vector
FROM sparse
WHERE size > 0
