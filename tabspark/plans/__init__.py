"""Batch jobs on the passenger and house tables.

Every job is a function that takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that
write output also take an output directory. Each ``*_sql`` module holds DuckDB SQL reference implementations of the
jobs in the matching module, for the tests to compare against.
"""
