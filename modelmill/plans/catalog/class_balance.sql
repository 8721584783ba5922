WITH all_labels AS (
    SELECT 'bank_contacts' AS dataset, y AS label_value FROM bank_contacts
    UNION ALL
    SELECT 'credit_accounts', default_next_month::VARCHAR FROM credit_accounts
    UNION ALL
    SELECT 'wide_samples', label::VARCHAR FROM wide_samples
)
SELECT dataset, label_value, count(*) AS n_rows,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS percentage
FROM all_labels
GROUP BY dataset, label_value
QUALIFY label_value IS NOT NULL
