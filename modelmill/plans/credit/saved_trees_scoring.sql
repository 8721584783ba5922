WITH {{leaves_reached}}
SELECT account_id, margin, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::INT AS y_predicted
FROM margins
