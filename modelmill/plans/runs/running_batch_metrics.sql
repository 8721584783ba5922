SELECT run_id, worker, epoch, batch_no, count(*) OVER so_far AS n_batches,
    avg(if(isfinite(loss), loss, NULL)) OVER so_far AS running_loss,
    100 * sum(correct) OVER so_far / sum(if(correct IS NULL, NULL, batch_rows)) OVER so_far
        AS running_accuracy,
    batch_seconds
FROM (SELECT DISTINCT * FROM batch_logs WHERE phase = 'train')
WINDOW so_far AS (PARTITION BY run_id, worker, epoch ORDER BY batch_no)
QUALIFY batch_no % 20 = 0
