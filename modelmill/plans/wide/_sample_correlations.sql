{{sample_cells}},
correlations AS (
    SELECT column_a, column_b, count(x) AS n_rows,
        if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
    FROM (
        SELECT a.column_name AS column_a, b.column_name AS column_b,
            if(b.v IS NULL, NULL, a.v) AS x, if(a.v IS NULL, NULL, b.v) AS y
        FROM sample_cells a JOIN sample_cells b USING (sample_id)
    )
    GROUP BY column_a, column_b
)
