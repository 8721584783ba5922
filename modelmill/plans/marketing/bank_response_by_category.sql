WITH {{contact_cells}},
answers AS (
    SELECT contact_id, category AS y FROM imputed WHERE column_name = 'y' AND y IN ('yes', 'no')
),
durations AS (SELECT contact_id, capped_v FROM capped WHERE column_name = 'duration')
SELECT column_name, category, count(*) FILTER (y = 'no') AS n_no,
    count(*) FILTER (y = 'yes') AS n_yes, n_yes / count(*) AS response_rate,
    avg(capped_v) AS mean_duration
FROM imputed JOIN answers USING (contact_id) LEFT JOIN durations USING (contact_id)
WHERE column_name <> 'y'
GROUP BY column_name, category
