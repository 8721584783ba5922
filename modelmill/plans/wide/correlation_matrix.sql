WITH {{sample_correlations}}
SELECT * FROM correlations
