{{account_cells}},
codes AS (
    SELECT col_position, v,
        row_number() OVER (PARTITION BY col_position ORDER BY min(account_id)) AS code,
        row_number() OVER (ORDER BY col_position, min(account_id)) AS wide_id
    FROM cells
    WHERE coded AND split = 'train' AND v IS NOT NULL
    GROUP BY col_position, v
)
