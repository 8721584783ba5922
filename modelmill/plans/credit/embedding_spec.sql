WITH {{account_cells}}
SELECT column_name, col_position,
    if(coded, count(DISTINCT v) FILTER (split = 'train'), NULL) AS n_categories,
    if(coded, least(600, round(1.6 * pow(n_categories, 0.56)))::INT, NULL) AS embedding_width
FROM cells
GROUP BY column_name, col_position, coded
