"""Batch jobs. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

Jobs that publish files take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each module's companion ``*_sql.py`` defines the expected results as DuckDB reference queries.
"""
