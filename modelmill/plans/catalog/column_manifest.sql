WITH {{cells_as_text}},
names AS (
    SELECT 'bank_contacts' AS dataset, row_number() OVER () - 2 AS col_position, column_name
    FROM (DESCRIBE bank_contacts)
    UNION ALL
    SELECT 'credit_accounts', row_number() OVER () - 2, column_name
    FROM (DESCRIBE credit_accounts)
),
counts AS (SELECT dataset, column_name, count(DISTINCT v) AS n FROM cells GROUP BY ALL)
SELECT dataset, column_types.col_position, column_name,
    if(col_type IN ('pos', 'real', 'count'), 'numeric', 'categorical') AS column_role,
    if(column_role = 'numeric', NULL, dim) AS declared,
    if(column_role = 'numeric', NULL, n) AS observed, observed > declared AS exceeds
FROM column_types JOIN names USING (dataset, col_position) JOIN counts USING (dataset, column_name)
