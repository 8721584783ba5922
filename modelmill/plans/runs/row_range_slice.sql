SELECT row_number() OVER (ORDER BY score_id) - 1 AS row_no, score_id, run_id, label
FROM (SELECT DISTINCT score_id, run_id, label FROM model_scores)
QUALIFY row_no - count(*) OVER () // 2 BETWEEN 0 AND 9999
