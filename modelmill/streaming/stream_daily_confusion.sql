WITH {{predictions}}
SELECT run_id, scored_at::DATE AS scored_on,
    count(*) FILTER (label = 1 AND predicted = 1) AS tp,
    count(*) FILTER (label = 0 AND predicted = 1) AS fp,
    count(*) FILTER (label = 1 AND predicted = 0) AS fn,
    count(*) FILTER (label = 0 AND predicted = 0) AS tn,
    (tp + tn) / count(*) AS accuracy, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
FROM predictions
WHERE kind = 'binary'
GROUP BY run_id, scored_on
