-- Each score once, with its kind and predicted class. Both are null if the row is unusable.
predictions AS (
    SELECT *,
        CASE
            WHEN logits IS NULL AND isfinite(score) AND score BETWEEN 0 AND 1
                AND label IN (0, 1) THEN 'binary'
            WHEN len(logits) = 10 AND len([v FOR v IN logits IF isfinite(v)]) = 10
                AND label BETWEEN 0 AND 9 THEN 'ten classes'
        END AS kind,
        CASE kind
            WHEN 'binary' THEN (score > 0.5)::INT
            WHEN 'ten classes' THEN list_position(logits, list_max(logits)) - 1
        END AS predicted
    FROM (SELECT DISTINCT ON (score_id) * FROM model_scores)
),
-- Each usable row twice: for its true class and for its predicted one.
mentions AS (
    SELECT *, unnest([label, predicted]) AS class, unnest([true, false]) AS as_label
    FROM predictions
    WHERE kind IS NOT NULL
),
classes AS (
    SELECT run_id, class, count(*) FILTER (as_label) AS support,
        coalesce(avg((label = predicted)::INT) FILTER (NOT as_label), 0) AS precision_score,
        coalesce(avg((label = predicted)::INT) FILTER (as_label), 0) AS recall_score,
        avg((label = predicted)::INT) AS f1_score
    FROM mentions
    GROUP BY run_id, class
)
