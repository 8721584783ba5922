WITH {{contact_cells}}
SELECT column_name, q1, q3, lower_fence, upper_fence,
    count(*) FILTER (v < lower_fence) AS n_below, count(*) FILTER (v > upper_fence) AS n_above,
    avg(v) AS mean_before, stddev_samp(v) AS std_before, max(v) AS max_before,
    avg(capped_v) AS mean_after, stddev_samp(capped_v) AS std_after, max(capped_v) AS max_after
FROM (SELECT unnest(['age', 'duration', 'campaign']) AS column_name)
LEFT JOIN capped USING (column_name)
GROUP BY column_name, q1, q3, lower_fence, upper_fence
