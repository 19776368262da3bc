"""Incremental filtering of rows by per-table high-water mark."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, from_json, lit, timestamp_micros

from laketier.functions.clock import EPOCH, to_micros, utc_midnight
from laketier.functions.columns import any_of, quoted
from laketier.functions.shapes import union_by_name

SOURCE_TABLE = "source_table"
# Default watermark for a table that has never been loaded.
INITIAL_WATERMARK = utc_midnight(1900, 1, 1)
# Maximum number of table watermarks per filter. Databases reject much longer predicates.
WATERMARKS_PER_FILTER = 64


@dataclass(frozen=True)
class Watermarks:
    """The time range to extract per source table: after ``mark`` and, if set, before ``limit``.

    Watermarks are pushed down as predicates to the database or Parquet reader, so other rows are
    never read. A large set of tables is split across several scans, each with its own watermarks.
    """

    # Rows of (table name, watermark, limit), with timestamps in epoch microseconds.
    listed: list[Row]

    @classmethod
    def of(cls, watermarks_df: DataFrame) -> Watermarks:
        """Build from one row per table with ``source_table``, ``mark`` and optional ``limit``."""
        limit = (
            "unix_micros(limit)" if "limit" in watermarks_df.columns else "bigint(NULL)"
        )
        return cls(
            watermarks_df.selectExpr(SOURCE_TABLE, "unix_micros(mark)", limit).collect()
        )

    @property
    def oldest(self) -> datetime:
        return EPOCH + timedelta(
            microseconds=min((row[1] for row in self.listed), default=0)
        )

    def select(
        self, df: DataFrame, watermark_col: str, lookback: timedelta = timedelta()
    ) -> DataFrame:
        """Return the rows strictly after their table's watermark minus ``lookback``.

        The table's watermark is added as ``start_mark``. Rows with a null ``watermark_col`` and
        rows from tables without a watermark are excluded.
        """
        table_col = col(SOURCE_TABLE)
        time_sql = quoted(watermark_col)
        lookback_us = to_micros(lookback)

        def build_range_predicate(
            watermark: int | str, limit: int | None = None
        ) -> str:
            is_after = f"{time_sql} > timestamp_micros({watermark} - {lookback_us}L)"
            return (
                is_after
                if limit is None
                else f"{is_after} AND {time_sql} < timestamp_micros({limit})"
            )

        def scan_tables(chunk: Sequence[Row]) -> DataFrame:
            predicates = [
                (table_col == table) & expr(build_range_predicate(*bounds))
                for table, *bounds in chunk
            ]
            watermarks_json = json.dumps(
                {table: watermark for table, watermark, _ in chunk}
            )
            watermark = timestamp_micros(
                from_json(lit(watermarks_json), "map<string,bigint>")[table_col]
            )
            return df.where(any_of(predicates)).withColumn("start_mark", watermark)

        offsets = range(0, max(len(self.listed), 1), WATERMARKS_PER_FILTER)
        filtered_df = union_by_name(
            scan_tables(self.listed[offset : offset + WATERMARKS_PER_FILTER])
            for offset in offsets
        )
        # Recheck in Spark, because a database may compare table names case-insensitively.
        return filtered_df.where(build_range_predicate("unix_micros(start_mark)"))
