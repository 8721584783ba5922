WITH {{account_cells}},
{{feature_gains}}
SELECT account_id, split, list(feature ORDER BY gain_rank) AS feature_names,
    list(v ORDER BY gain_rank) AS features, label
FROM cells JOIN gains ON column_name = feature AND gain_rank <= 5
GROUP BY account_id, split, label
