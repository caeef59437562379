"""Batch jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs with an `output` argument write tables to that path and finish writing before they return. If it is
omitted, they use a new directory under `spark.checkpoint.dir`.
"""
