WITH {{contact_cells}}
SELECT column_name, category, min(contact_id) AS first_id,
    row_number() OVER (PARTITION BY column_name ORDER BY min(contact_id)) - 1 AS first_seen_code,
    row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS sorted_code
FROM texts
GROUP BY column_name, category
