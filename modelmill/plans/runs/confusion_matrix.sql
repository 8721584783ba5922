WITH {{predictions}},
grid AS (
    SELECT run_id, a.class AS label, b.class AS predicted
    FROM classes a JOIN classes b USING (run_id)
)
SELECT run_id, label, predicted, count(score_id) AS n_rows
FROM grid LEFT JOIN predictions USING (run_id, label, predicted)
GROUP BY ALL
