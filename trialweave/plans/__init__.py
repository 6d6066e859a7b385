"""Batch jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
A ``.sql`` file named after a job holds the equivalent DuckDB query, and the tests compare the two results.
"""
