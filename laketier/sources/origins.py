"""Sources for incremental loads: a folder, a DataFrame or a relational database.

Every source exposes a ``source_table`` column. It is read from the data when one relation holds
changes for several tables, and is a constant otherwise. Source columns whose names collide with
the load's reserved columns are prefixed with ``source_``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import explode, lit

from laketier.operators.marks import SOURCE_TABLE
from laketier.sources.parquet import read_merged

# Metadata columns that a load adds to its layers and their change feeds.
LOAD_COLUMNS = (
    "source_watermark",
    "start_mark",
    "run_no",
    "ingestion_timestamp",
    "is_valid",
    "commit_version",
    "change_type",
)


class Source(Protocol):
    def tables(self) -> DataFrame:
        """Return one row per ``source_table`` to load."""

    def rows(self, watermark_column: str, since: datetime) -> DataFrame:
        """Return the source rows. ``since`` is only a lower-bound hint for ``watermark_column``."""


@dataclass(frozen=True)
class FrameSource:
    """A source backed by a DataFrame. Without ``names``, table names are taken from the data."""

    frame: DataFrame
    names: DataFrame | None = None

    @classmethod
    def from_folder(
        cls, spark: SparkSession, path: str, table_name: str | None = None
    ) -> FrameSource:
        """Read the Parquet files under ``path``. Pass ``table_name`` if they form one table."""
        df = read_merged(spark, path)
        if table_name is None:
            return cls(df)
        return cls(
            _with_source_table(df, table_name), _table_names(spark, [table_name])
        )

    def tables(self) -> DataFrame:
        return (
            self.frame.select(SOURCE_TABLE).distinct()
            if self.names is None
            else self.names
        )

    def rows(self, watermark_column: str, since: datetime) -> DataFrame:
        return _rename_reserved_columns(self.frame, LOAD_COLUMNS)


@dataclass(frozen=True)
class DatabaseSource:
    """A ``relation`` read over JDBC, with the column types that the database reports.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. ``names`` lists the
    tables to load if the relation has a ``source_table`` column; otherwise it is one table. Set
    ``split_by`` to a numeric or date/time column to partition the read across ``connections``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    relation: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    names: DataFrame | None = None
    split_by: str | None = None
    connections: int = 8

    def tables(self) -> DataFrame:
        return (
            _table_names(self.spark, [self.relation])
            if self.names is None
            else self.names
        )

    def rows(self, watermark_column: str, since: datetime) -> DataFrame:
        reader = self._reader().options(
            dbtable=self.relation, **self._shares(watermark_column, since)
        )
        df = _rename_reserved_columns(reader.load(), LOAD_COLUMNS)
        return _with_source_table(df, self.relation) if self.names is None else df

    def _reader(self) -> DataFrameReader:
        jdbc_options = {"url": self.url, "fetchsize": "10000", **self.options}
        return self.spark.read.format("jdbc").options(**jdbc_options)

    def _shares(self, watermark_column: str, since: datetime) -> dict[str, str]:
        """Return JDBC partitioning options based on the ``split_by`` range of recent rows.

        The bounds affect only partition balance, not which rows are read. Bounds over the whole
        table would put all new rows in the last partition.
        """
        if self.split_by is None or self.connections < 2:
            return {}
        query = (
            f"SELECT MIN({self.split_by}) AS lowest, MAX({self.split_by}) AS highest "
            f"FROM {self.relation} WHERE {watermark_column} > {{ts '{since:%Y-%m-%d %H:%M:%S}'}}"
        )
        lower_bound, upper_bound = self._reader().option("query", query).load().first()
        if lower_bound is None:
            return {}
        if not isinstance(lower_bound, date):
            lower_bound = int(lower_bound)
            upper_bound = int(upper_bound)
        return {
            "partitionColumn": self.split_by,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(self.connections),
        }


def _with_source_table(df: DataFrame, table_name: str) -> DataFrame:
    return _rename_reserved_columns(df, [SOURCE_TABLE]).withColumn(
        SOURCE_TABLE, lit(table_name)
    )


def _rename_reserved_columns(df: DataFrame, reserved_names: Sequence[str]) -> DataFrame:
    """Prefix reserved column names (case-insensitive) with ``source_`` until they are unique."""
    used_names = {*reserved_names, *map(str.lower, df.columns)}
    for name in (name for name in df.columns if name.lower() in reserved_names):
        new_name = name
        while new_name.lower() in used_names:
            new_name = f"source_{new_name}"
        df = df.withColumnRenamed(name, new_name)
    return df


def _table_names(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(names))).alias(SOURCE_TABLE)
    )
