-- uses: current_clients
SELECT
    row_number() OVER (ORDER BY first_came, client_id) AS clientkey,
    client_id AS clientid, name AS clientname, email
FROM current_clients
