"""Batch jobs: functions that take ``(spark, data_dir)`` and wire inputs, operators and outputs together.

Jobs that write tables also take ``out_dir``. Each ``*_sql`` module holds DuckDB reference queries
for the corresponding jobs, which the tests use to verify results independently.
"""
