WITH {{predictions}},
f1 AS (
    SELECT run_id, avg(f1_score) AS macro, sum(if(class = 1, f1_score, 0)) AS of_class_one
    FROM classes
    GROUP BY run_id
)
SELECT run_id, count(kind) AS n_rows, count(*) - count(kind) AS n_skipped,
    avg((label = predicted)::INT) AS accuracy, any_value(macro) AS macro_f1,
    if(bool_and(kind = 'binary'), any_value(of_class_one), NULL) AS binary_f1
FROM predictions LEFT JOIN f1 USING (run_id)
GROUP BY run_id
