"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write files use a new folder under ``spark.checkpoint.dir`` unless a path is provided. The
``_sql`` modules contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
