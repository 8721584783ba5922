-- Every cell of the training tables, other than the ids, as text.
cells AS (
    SELECT 'bank_contacts' AS dataset, column_name, v
    FROM (SELECT COLUMNS(* EXCLUDE (contact_id))::VARCHAR FROM bank_contacts)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'credit_accounts', column_name, v
    FROM (SELECT COLUMNS(* EXCLUDE (account_id, split))::VARCHAR FROM credit_accounts)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'wide_samples', column_name, v
    FROM (SELECT COLUMNS(* EXCLUDE (sample_id))::VARCHAR FROM wide_samples)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
