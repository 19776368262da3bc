"""Incremental, layered data loads (raw, bronze, silver, gold) on plain PySpark and Parquet."""

__version__ = "0.1.0"
