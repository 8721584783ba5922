SELECT contact_id, y,
    (
        5 * (row_number() OVER (PARTITION BY y ORDER BY contact_id) - 1)
        // count(*) OVER (PARTITION BY y)
    )::INT AS fold
FROM bank_contacts
WHERE y IS NOT NULL
