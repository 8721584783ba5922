-- One row per account and feature. Values that are not finite are null.
cells AS (
    SELECT * REPLACE (if(isfinite(v), v, NULL) AS v), col_position < 9 AS coded
    FROM (
        SELECT account_id, split, default_next_month AS label,
            unnest(range(22))::INT AS col_position,
            unnest([
                'sex', 'education', 'marriage', 'pay_0', 'pay_2', 'pay_3', 'pay_4', 'pay_5',
                'pay_6', 'limit_bal', 'bill_amt1', 'bill_amt2', 'bill_amt3', 'bill_amt4',
                'bill_amt5', 'bill_amt6', 'pay_amt1', 'pay_amt2', 'pay_amt3', 'pay_amt4',
                'pay_amt5', 'pay_amt6'
            ]) AS column_name,
            unnest(list_value(*COLUMNS(* EXCLUDE (account_id, default_next_month, split)))) AS v
        FROM credit_accounts
    )
)
