SELECT shard, printf('part_%04d.parquet', shard) AS file_name, count(*) AS n_rows,
    min(contact_id) AS first_id, max(contact_id) AS last_id,
    coalesce(sum(duration), 0)::BIGINT AS duration_sum
FROM (SELECT *, (row_number() OVER (ORDER BY contact_id) - 1) // 10000 AS shard FROM bank_contacts)
GROUP BY shard
