WITH numbered AS (
    SELECT account_id, row_number() OVER (ORDER BY account_id) - 1 AS i, count(*) OVER () AS n
    FROM credit_accounts
)
SELECT i * greatest(1, n // 1000) // n AS shard, count(*) AS n_rows, min(account_id) AS first_id,
    max(account_id) AS last_id
FROM numbered
GROUP BY shard
