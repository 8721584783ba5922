WITH {{contact_cells}},
{{prospect_records}},
new_texts AS (
    SELECT file_id, line_no, column_name, if(raw = 'unknown', commonest, raw) AS category
    FROM (
        UNPIVOT prospects
        ON job, marital, education, in_default, housing, loan, contact, contact_month, day_of_week,
            poutcome
        INTO NAME column_name VALUE raw
    ) LEFT JOIN modes USING (column_name)
),
encoded AS (
    SELECT file_id, line_no, column_name, coalesce(code, -1) AS v
    FROM new_texts LEFT JOIN codes USING (column_name, category)
    UNION ALL
    SELECT file_id, line_no, column_name, if(v > upper_fence, trunc(upper_fence)::BIGINT, v)
    FROM (UNPIVOT prospects ON age, duration, campaign INTO NAME column_name VALUE v)
    LEFT JOIN fences USING (column_name)
)
SELECT *
FROM (SELECT file_id, line_no, prospect_id FROM prospects)
LEFT JOIN (
    PIVOT encoded
    ON column_name IN (
        'age', 'job', 'marital', 'education', 'in_default', 'housing', 'loan', 'contact',
        'contact_month', 'day_of_week', 'duration', 'campaign', 'poutcome'
    )
    USING any_value(v)
) USING (file_id, line_no)
