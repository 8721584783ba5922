SELECT run_id, epoch, count(*) AS n_batches, count(*) FILTER (NOT isfinite(loss)) AS n_diverged,
    avg(loss) FILTER (isfinite(loss)) AS mean_loss,
    last(loss ORDER BY logged_at, batch_no, worker) FILTER (isfinite(loss)) AS latest_loss,
    max(logged_at) AS last_logged_at
FROM (SELECT DISTINCT * FROM batch_logs WHERE phase = 'train')
GROUP BY run_id, epoch
