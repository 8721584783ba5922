WITH {{contact_cells}},
spans AS (
    SELECT column_name, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi
    FROM skewed
    GROUP BY column_name
    HAVING lo < hi
),
points AS (
    SELECT *, lo - 3 * h + point_no * (hi - lo + 6 * h) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM spans)
),
curves AS (
    SELECT column_name, point_no, x, h,
        avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM points JOIN skewed USING (column_name)
    GROUP BY ALL
)
SELECT column_name, point_no, x, if(height < 1e-12, 0, height) AS density, h AS bandwidth
FROM curves
