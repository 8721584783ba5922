WITH {{predictions}},
usable AS (
    SELECT *, if(label = 1, score, 1 - score) AS likelihood, list_max(logits)::DOUBLE AS top
    FROM predictions
    WHERE kind IS NOT NULL
)
SELECT run_id, count(*) AS n_rows,
    avg(if(
        kind = 'binary',
        -ln(greatest(likelihood, exp(-100))),
        ln(list_sum([exp(v - top) FOR v IN logits])) + top - logits[label + 1]
    )) AS mean_loss
FROM usable
GROUP BY run_id
