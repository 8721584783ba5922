WITH {{prospect_records}},
fields AS (
    SELECT file_id, unnest(range(16))::INT AS col_position, unnest(f) AS v,
        unnest([
            'prospect_id', 'age', 'job', 'marital', 'education', 'in_default', 'housing', 'loan',
            'contact', 'contact_month', 'day_of_week', 'duration', 'campaign', 'pdays', 'previous',
            'poutcome'
        ]) AS column_name
    FROM records
)
SELECT file_id, col_position, column_name,
    CASE
        WHEN count(v) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(v, '-?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(v) AS n_values, count(*) - count(v) AS n_empty
FROM fields
GROUP BY file_id, col_position, column_name
