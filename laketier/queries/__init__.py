"""Predefined jobs and reports over a directory of recorded input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables or run
streams use a scratch directory and read their results back from it. The ``*_SQL`` constants are
straightforward DuckDB reference implementations that the tests compare the queries against.
"""
