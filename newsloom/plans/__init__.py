"""Predefined queries over a directory of raw tables: ``query(spark, data_dir) -> DataFrame``.

Each query connects tables to operators or jobs. Queries that write data take an ``output``
directory, which defaults to a scratch directory. Queries that run a streaming job replay the stored
log through that job into an empty directory and return the job's output.

Each ``<area>_sql`` module provides DuckDB SQL equivalents of its area's exact queries, so that
their results can be validated on a second engine.
"""
