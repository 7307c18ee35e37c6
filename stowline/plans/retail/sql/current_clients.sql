-- uses: usable_clients
SELECT *, min(batch_date) OVER (PARTITION BY client_id) AS first_came
FROM usable_clients
WHERE place = 1 AND client_id IS NOT NULL
QUALIFY batch_date = max(batch_date) OVER (PARTITION BY client_id)
