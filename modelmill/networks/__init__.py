"""Neural networks for tabular and image data, with training and inference on Spark."""
