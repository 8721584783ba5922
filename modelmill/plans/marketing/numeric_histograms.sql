WITH {{contact_cells}},
spans AS (
    SELECT column_name, count(*) AS n, min(v) AS lo, max(v) AS hi,
        2 * any_value(q3 - q1) / pow(n, 1 / 3) AS h
    FROM capped
    GROUP BY column_name
),
layout AS (
    SELECT *, if(lo = hi, 1, least(50, if(h = 0, floor(sqrt(n)), ceil((hi - lo) / h))))::INT AS k,
        if(lo = hi, 1, (hi - lo) / k) AS width
    FROM spans
),
filled AS (
    SELECT column_name, if(lo = hi, 0, least(k - 1, (v - lo) * k // (hi - lo))) AS bin_no,
        count(*) AS held
    FROM skewed JOIN layout USING (column_name)
    GROUP BY ALL
)
SELECT column_name, bin_no::INT AS bin_no, if(lo = hi, lo - 0.5, lo + bin_no * width) AS left_edge,
    left_edge + width AS right_edge, coalesce(held, 0) AS n_rows, n_rows / (n * width) AS density
FROM (SELECT *, unnest(range(k)) AS bin_no FROM layout) LEFT JOIN filled USING (column_name, bin_no)
