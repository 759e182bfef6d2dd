"""Batch jobs.

A job is a function that takes a Spark session and ``inputs``: a folder of tables, or an ``Inputs`` that specifies other
sources. It returns its result as a DataFrame. Jobs that persist results also take an ``output`` folder; if it is
omitted they write to scratch space, which is useful for trial runs.

Each package's ``plain_sql`` module contains equivalent reference SQL queries, which the tests run in DuckDB.
"""
