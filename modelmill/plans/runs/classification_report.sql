WITH {{predictions}}
SELECT run_id, class::VARCHAR AS entry, precision_score, recall_score, f1_score, support
FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
    sum(support)::BIGINT
FROM classes
GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', weighted_avg(precision_score, support),
    weighted_avg(recall_score, support), weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes
GROUP BY run_id
