WITH timed AS (
    SELECT *,
        sum(batch_seconds) FILTER (isfinite(batch_seconds))
            OVER (PARTITION BY run_id, epoch, phase, worker) AS worker_seconds
    FROM (SELECT DISTINCT * FROM batch_logs)
)
SELECT run_id, epoch, phase, count(*) AS n_batches, sum(batch_rows)::BIGINT AS n_rows,
    sum(loss * batch_rows) FILTER (isfinite(loss)) / sum(batch_rows) FILTER (isfinite(loss))
        AS mean_loss,
    100 * sum(correct) / sum(batch_rows) FILTER (correct IS NOT NULL) AS accuracy,
    max(worker_seconds) AS elapsed_seconds
FROM timed
GROUP BY run_id, epoch, phase
