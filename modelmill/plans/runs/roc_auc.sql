WITH {{predictions}},
ranked AS (
    SELECT run_id, label, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM predictions
    WHERE kind = 'binary'
    WINDOW rising AS (PARTITION BY run_id ORDER BY score)
)
SELECT run_id, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
    (avg(mid_rank) FILTER (label = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
FROM ranked
GROUP BY run_id
