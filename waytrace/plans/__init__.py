"""Runnable jobs: each takes a SparkSession and a source directory and returns a DataFrame.

Jobs that write output take a ``target`` directory, which defaults to a new scratch directory. The
``*_sql`` modules contain equivalent DuckDB queries that the tests use as a reference.
"""
