"""Batch jobs and reports.

Each provides a function over DataFrames or tables, and a ``(spark, data_dir)`` entry point that
runs it on a data directory. Each ``*_sql`` module holds the equivalent DuckDB SQL for the module
it is named after.
"""
