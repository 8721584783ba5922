WITH {{account_codes}}
SELECT account_id, split, list(coalesce(wide_id, 0) ORDER BY col_position) AS wide_ids
FROM cells LEFT JOIN codes USING (col_position, v)
WHERE coded
GROUP BY account_id, split
