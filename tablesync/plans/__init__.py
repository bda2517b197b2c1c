"""Batch jobs. Each takes a SparkSession, the input table directory and `Options`, and returns a DataFrame."""
