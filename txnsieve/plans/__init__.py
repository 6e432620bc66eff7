"""Batch jobs and reports, grouped by domain.

Each has two forms: a reusable function that takes DataFrames and parameters, and an entry point
that takes `(spark, data_dir)` and runs it with the defaults on the tables in a data directory.
"""
