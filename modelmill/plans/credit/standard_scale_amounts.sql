WITH {{account_cells}},
moments AS (
    SELECT col_position, avg(v) AS mean, if(min(v) = max(v), 1, stddev_pop(v)) AS deviation
    FROM cells
    WHERE split = 'train'
    GROUP BY col_position
)
SELECT account_id, split, list((v - mean) / deviation ORDER BY col_position) AS scaled
FROM cells LEFT JOIN moments USING (col_position)
WHERE NOT coded
GROUP BY account_id, split
