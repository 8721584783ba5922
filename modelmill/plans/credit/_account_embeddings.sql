WITH {{account_cells}},
tensors AS (
    SELECT tensor_name[11:] AS name, shape, vals::DOUBLE[] AS vals
    FROM saved_tensors
    WHERE model_name = 'wide_deep'
),
pieces AS (
    SELECT account_id, label, col_position, coalesce(list_position(codes.vals, v), 0) AS entry,
        embedding.vals[entry * embedding.shape[2] + 1:(entry + 1) * embedding.shape[2]] AS piece
    FROM cells
    JOIN tensors codes ON codes.name = column_name || '.codes'
    JOIN tensors embedding ON embedding.name = column_name || '.embedding'
    UNION ALL
    SELECT account_id, label, col_position, NULL,
        [coalesce(
            (v - (SELECT vals FROM tensors WHERE name = 'amounts.mean')[col_position - 8])
            / (SELECT vals FROM tensors WHERE name = 'amounts.std')[col_position - 8],
            0
        )]
    FROM cells
    WHERE NOT coded
)
SELECT account_id, flatten(list(piece ORDER BY col_position)) AS embedding, label
FROM pieces
GROUP BY account_id, label
