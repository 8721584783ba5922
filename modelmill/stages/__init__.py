"""Preprocessing steps and classifiers as `pyspark.ml` stages that can be chained, saved and tuned."""
