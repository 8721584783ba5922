gains AS (
    SELECT feature, count(*) AS n_splits, avg(gain) AS mean_gain,
        row_number() OVER (ORDER BY avg(gain) DESC, feature)::INT AS gain_rank
    FROM tree_nodes
    WHERE NOT is_leaf
    GROUP BY feature
)
