WITH {{predictions}},
folds AS (
    SELECT search_id, run_id, avg(f1) AS macro_f1
    FROM (
        SELECT search_id, run_id, fold, class, avg((label = predicted)::INT) AS f1
        FROM mentions
        WHERE kind = 'binary' AND search_id IS NOT NULL AND fold IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY search_id, run_id, fold
)
SELECT search_id, run_id, count(*)::INT AS n_folds, avg(macro_f1) AS mean_f1,
    row_number() OVER (PARTITION BY search_id ORDER BY round(mean_f1, 9) DESC, run_id)::INT AS place
FROM folds
GROUP BY search_id, run_id
