WITH {{leaves_reached}}
SELECT account_id, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::INT AS y_predicted,
    (count(*) - count(v))::INT AS n_missing
FROM margins JOIN cells USING (account_id)
GROUP BY account_id, margin
