"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is any location that ``sources.store.Store`` can read, and is never written to. Queries
that run a job write its output to a scratch directory and read the result back from there.

The ``*_sql`` modules provide reference implementations in DuckDB SQL. The tests compare the two.
"""
