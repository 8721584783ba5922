WITH {{cells_as_text}}
SELECT dataset, column_name,
    count(*) FILTER (v IS NULL OR dataset <> 'bank_contacts' AND v SIMILAR TO '-?(nan|inf)')
        AS n_missing
FROM cells
WHERE column_name NOT IN ('default_next_month', 'label')
GROUP BY dataset, column_name
