WITH {{contact_cells}},
counts AS (
    SELECT column_name, NULL::BIGINT AS v, category, count(*) AS n FROM texts GROUP BY ALL
    UNION ALL
    SELECT column_name, v, v::VARCHAR, count(*) FROM numbers GROUP BY ALL
),
layout AS (
    SELECT column_name, (row_number() OVER () - 1)::INT AS col_position,
        if(column_type = 'VARCHAR', 'text', 'number') AS kind,
        (SELECT count(*) FROM bank_contacts) AS n_rows
    FROM (DESCRIBE SELECT * EXCLUDE (contact_id) FROM bank_contacts)
)
SELECT column_name, col_position, kind, n_rows,
    (n_rows - coalesce(sum(n), 0))::BIGINT AS n_null,
    coalesce(sum(n) FILTER (category = 'unknown'), 0)::BIGINT AS n_unknown,
    count(n) AS n_distinct,
    first(category ORDER BY n DESC, v, category) AS mode_value,
    coalesce(max(n), 0) AS mode_count
FROM layout LEFT JOIN counts USING (column_name)
GROUP BY column_name, col_position, kind, n_rows
