WITH {{sample_cells}}
SELECT column_name, count(v) AS n_values, count(*) - count(v) AS n_missing, avg(v) AS mean_value,
    stddev_samp(v) AS std_dev, min(v) AS min_value, quantile_cont(v, 0.25) AS q1,
    quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM sample_cells
GROUP BY column_name
