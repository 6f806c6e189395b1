"""Predefined reports and jobs over a folder of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output use a temporary
warehouse in the session's shared folder; to persist the results, call the same job from
:mod:`holdfast.plans` or :mod:`holdfast.streaming` with your own warehouse.

The ``*_sql`` modules provide equivalent DuckDB SQL queries, and the tests compare the results.
"""
