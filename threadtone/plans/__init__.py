"""Batch jobs.

A *query* is a function that takes ``(spark, data_dir)``, runs a job on a directory of archive
tables and returns a DataFrame. Queries that also write tables, models or reports take an ``output``
directory, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module is a DuckDB SQL reference implementation of the matching module, for tests.
"""
