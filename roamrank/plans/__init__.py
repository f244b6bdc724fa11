"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also
accept an ``output`` path, which defaults to a session-scoped scratch directory.
The corresponding ``*_sql`` modules provide reference implementations in DuckDB SQL.
"""
