"""Predefined queries and jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory either holds one ``NAME.parquet`` per table or is a store published by a job. Queries that write
output take an ``output_dir``, by default a new directory under ``spark.checkpoint.dir``, and never modify their input.

Where a query can be expressed in plain SQL, the ``NAME_SQL`` constant below the function holds the DuckDB reference
query, and the tests check that both return the same result.
"""
