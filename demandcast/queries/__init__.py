"""Predefined queries over a folder of Parquet tables. Each takes ``(spark, folder)`` and returns a DataFrame.

A module's ``_sql`` counterpart holds the equivalent DuckDB SQL, which the tests use as a reference implementation.
Queries that run a job publish to a scratch folder; to keep the output, run the job directly with your own output path.
"""
