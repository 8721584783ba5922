WITH {{feature_gains}}
SELECT * FROM gains WHERE gain_rank <= 25
