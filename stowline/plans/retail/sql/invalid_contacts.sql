SELECT
    *,
    (len(regexp_extract_all(phone, '[0-9]')) <> 11) IS TRUE AS bad_phone_length,
    (phone[1] <> '8') IS TRUE AS bad_phone_prefix,
    regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') IS FALSE
        AS bad_email,
    client_id IS NULL AS missing_id
FROM stage_clients
WHERE bad_phone_length OR bad_phone_prefix OR bad_email OR missing_id
