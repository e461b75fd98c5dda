"""Whole jobs over tables in a folder: each takes ``(spark, data_dir)`` and returns a DataFrame."""
