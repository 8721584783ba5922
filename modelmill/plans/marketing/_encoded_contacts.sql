{{contact_cells}},
encoded AS (
    SELECT contact_id, column_name, code AS v FROM imputed JOIN codes USING (column_name, category)
    UNION ALL
    SELECT contact_id, column_name, capped_v FROM capped
),
encoded_contacts AS (
    SELECT *
    FROM (SELECT contact_id FROM bank_contacts)
    LEFT JOIN (
        PIVOT encoded
        ON column_name IN (
            'age', 'job', 'marital', 'education', 'in_default', 'housing', 'loan', 'contact',
            'contact_month', 'day_of_week', 'duration', 'campaign', 'poutcome', 'y'
        )
        USING any_value(v)
    ) USING (contact_id)
)
