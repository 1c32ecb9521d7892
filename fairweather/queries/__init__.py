"""Predefined queries: functions that take ``(spark, data_dir)`` and run against a directory of input tables.

A query that wraps a job runs it in a new warehouse under the shared directory and returns the job's output
table. Each module has a companion ``*_sql`` module that defines the same results in DuckDB SQL, as an
independent reference implementation for the tests.
"""
