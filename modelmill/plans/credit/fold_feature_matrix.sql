WITH {{account_cells}}
SELECT account_id, 1 AS fold, split, list(v ORDER BY col_position) AS features, label
FROM cells
GROUP BY account_id, split, label
