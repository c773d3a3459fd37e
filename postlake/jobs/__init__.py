"""Predefined jobs that run on a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take a
``warehouse`` location, which defaults to a temporary directory that lasts for the lifetime of the
application. The ``*_sql`` modules provide DuckDB reference queries for the tests.
"""
