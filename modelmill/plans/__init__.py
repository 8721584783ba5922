"""Spark jobs that run on the project's tables.

Every job takes (spark, data_dir) and returns a DataFrame. Jobs that write files also accept an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
