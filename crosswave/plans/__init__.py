"""Named queries: functions that take ``(spark, data_dir)`` and read a directory of survey tables.

Each module has a companion ``*_sql`` module with equivalent queries in plain DuckDB SQL. The SQL shares
no logic with the Spark code, so the tests use it as an independent reference implementation.
"""
