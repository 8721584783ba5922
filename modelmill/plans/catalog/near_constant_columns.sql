WITH {{cells_as_text}},
counts AS (
    SELECT dataset, column_name, v::DOUBLE AS x, count(*) FILTER (isfinite(v::DOUBLE)) AS n
    FROM cells
    WHERE column_name SIMILAR TO 'age|duration|campaign|pdays|previous|feature_.*'
    GROUP BY ALL
)
SELECT dataset, column_name, first(x ORDER BY n DESC, x) FILTER (n > 0) AS top_value,
    max(n) AS top_count, max(n) / nullif(sum(n), 0) AS top_share,
    coalesce(top_share > 0.8, true) AS dropped
FROM counts
GROUP BY dataset, column_name
