WITH {{cells_as_text}},
counts AS (
    SELECT dataset, column_name, v::DOUBLE + 0 AS x, count(*) FILTER (isfinite(v::DOUBLE)) AS n
    FROM cells
    WHERE column_name SIMILAR TO 'age|duration|campaign|pdays|previous|feature_.*'
        OR dataset = 'credit_accounts'
        AND column_name SIMILAR TO 'sex|education|marriage|(pay|limit|bill)_.*'
    GROUP BY ALL
),
ranked AS (
    SELECT *, sum(n) OVER own AS n_values, max(n) OVER own AS top,
        row_number() OVER (own ORDER BY n DESC, x)::INT AS count_rank
    FROM counts
    WINDOW own AS (PARTITION BY dataset, column_name)
)
SELECT dataset, column_name, count_rank,
    if(100 * n > n_values, x, NULL) AS frequent_value, if(100 * n > n_values, n, 0) AS n_rows,
    n_values::BIGINT AS n_values, n_values = 0 OR 5 * top > 4 * n_values AS dropped
FROM ranked
WHERE 100 * n > n_values OR count_rank = 1
