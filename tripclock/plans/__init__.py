"""Batch jobs and queries, one module per subject area.

A *job* takes its input and output paths. A *query* takes ``(spark, data_dir)``, reads the raw
tables in that directory and returns a DataFrame; any job it runs uses a fresh workspace. Each
``*_SQL`` constant is the equivalent DuckDB reference query, and the tests compare the two
results.
"""
