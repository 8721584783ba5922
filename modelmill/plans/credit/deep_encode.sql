WITH {{account_codes}}
SELECT account_id, split, list(coalesce(code, 0) ORDER BY col_position) FILTER (coded) AS codes,
    list(v ORDER BY col_position) FILTER (NOT coded) AS amounts
FROM cells LEFT JOIN codes USING (col_position, v)
GROUP BY account_id, split
