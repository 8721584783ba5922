WITH {{sample_correlations}},
pairs AS (
    SELECT *, try_cast(column_b[9:] AS INT) AS other,
        other < try_cast(column_a[9:] AS INT) AND abs(correlation) > 0.8 AS repeats
    FROM correlations
    WHERE column_a <> 'label'
)
SELECT column_a AS feature, count(*) FILTER (repeats) > 0 AS dropped,
    arg_min(column_b, other) FILTER (repeats) AS partner,
    arg_min(correlation, other) FILTER (repeats) AS correlation
FROM pairs
GROUP BY column_a
