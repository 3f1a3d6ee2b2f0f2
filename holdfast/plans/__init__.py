"""Predefined queries and jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write results also take ``output_dir``, which defaults to a new directory under the
session's ``spark.checkpoint.dir``. A query module's companion ``*_sql`` module contains DuckDB SQL
reference implementations, which the tests use to validate the Spark results.
"""
