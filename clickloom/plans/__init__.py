"""Named queries: functions of ``(spark, data_dir)`` over the tables in a data directory.

Queries write intermediate output to unique paths in the cluster's shared directory. Each companion
``<module>_sql`` module provides equivalent DuckDB queries for results expressible in SQL.
"""
