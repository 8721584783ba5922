-- The contacts' non-null cells, and the statistics with which they are cleaned.
texts AS (
    UNPIVOT bank_contacts
    ON job, marital, education, in_default, housing, loan, contact, contact_month, day_of_week,
        poutcome, y
    INTO NAME column_name VALUE category
),
numbers AS (
    UNPIVOT bank_contacts ON age, duration, campaign, pdays, previous INTO NAME column_name VALUE v
),
skewed AS (
    SELECT contact_id, column_name, v FROM numbers WHERE column_name NOT IN ('pdays', 'previous')
),
modes AS (
    SELECT column_name, first(category ORDER BY n DESC, category) AS commonest
    FROM (SELECT column_name, category, count(*) AS n FROM texts GROUP BY ALL)
    GROUP BY ALL
),
imputed AS (
    SELECT contact_id, column_name, if(category = 'unknown', commonest, category) AS category
    FROM texts JOIN modes USING (column_name)
),
codes AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code
    FROM (SELECT DISTINCT column_name, category FROM imputed)
),
fences AS (
    SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM skewed
    GROUP BY column_name
),
capped AS (
    SELECT *, if(v > upper_fence, trunc(upper_fence)::BIGINT, v) AS capped_v
    FROM skewed JOIN fences USING (column_name)
)
