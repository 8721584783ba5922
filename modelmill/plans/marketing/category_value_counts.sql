WITH {{contact_cells}}
SELECT column_name, category, count(*) AS n_rows,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS count_rank
FROM texts
GROUP BY column_name, category
