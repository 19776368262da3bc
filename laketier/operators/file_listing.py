"""Plan maintenance from a listing of data files, for any number of tables at once.

A listing has one row per file: ``file_path``, ``table_path``, ``size_bytes``, ``modified_at``,
``is_committed`` and ``superseded_at``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, when

from laketier.functions.clock import instant
from laketier.operators.skew import lookup_join
from laketier.operators.timeline import Timeline
from laketier.sources.scratch import materialize_if_needed

MIB = 2**20
RETENTION = timedelta(hours=168)


@dataclass(frozen=True)
class FileSizeThresholds:
    """Thresholds for compacting files under ``small`` bytes into files of up to ``largest`` bytes."""

    small: int = 64 * MIB
    largest: int = 128 * MIB


def sweep_expired(
    listing: DataFrame,
    now: datetime,
    retention: timedelta = RETENTION,
    on_expired: Callable[[str], None] | None = None,
) -> DataFrame:
    """Return the files that have been unused for longer than ``retention``, with the ``reason``.

    The library does not delete listed files. To delete them, pass a callback as
    ``on_expired``; it runs on the executors for each path, more than once if a task is
    retried.
    """
    expired = listing.where(_is_expired(now - retention)).select(
        "file_path",
        "table_path",
        "size_bytes",
        _unused_since().alias("unused_since"),
        when(isnull("superseded_at"), "uncommitted")
        .otherwise("superseded")
        .alias("reason"),
    )

    def process_partition(rows: Iterator[Row]) -> None:
        for (path,) in rows:
            on_expired(path)

    if on_expired:
        expired.select("file_path").foreachPartition(process_partition)
    return expired


def plan_compaction(
    listing: DataFrame, thresholds: FileSizeThresholds = FileSizeThresholds()
) -> DataFrame:
    """Assign small live files a compaction ``group_no``, for tables with more than one such file.

    A table's files are sorted by path and binned by cumulative size at a fixed stride. The stride
    leaves headroom for the table's largest candidate, so no group exceeds ``thresholds.largest``.
    """
    size = col("size_bytes")
    candidates = listing.where(
        _is_live() & (size >= 0) & (size < thresholds.small)
    ).select("file_path", "table_path", "size_bytes")
    strides = (
        candidates.groupBy("table_path")
        .agg(
            (thresholds.largest - F.max(size)).alias("stride"),
            count("*").alias("files"),
        )
        .where(col("files") > 1)
    )
    eligible = lookup_join(
        candidates, materialize_if_needed(strides), ["table_path"], "inner"
    )
    with_offsets = (
        Timeline.of(eligible, ["table_path"], ["file_path"])
        .sum_before("offset", size)
        .rows()
    )
    return with_offsets.selectExpr(*candidates.columns, "offset DIV stride AS group_no")


def summarize_storage_health(
    listing: DataFrame,
    now: datetime,
    retention: timedelta = RETENTION,
    thresholds: FileSizeThresholds = FileSizeThresholds(),
) -> DataFrame:
    """Return live and small file counts, and live, retained and reclaimable bytes per table."""
    is_live = _is_live()
    is_expired = _is_expired(now - retention)

    def sum_bytes_if(condition: Column) -> Column:
        return F.sum(when(condition, col("size_bytes")).otherwise(0))

    return listing.groupBy("table_path").agg(
        count_if(is_live).alias("live_files"),
        count_if(is_live & (col("size_bytes") < thresholds.small)).alias("small_files"),
        sum_bytes_if(is_live).alias("live_bytes"),
        sum_bytes_if(~is_live & ~is_expired).alias("retained_bytes"),
        sum_bytes_if(is_expired).alias("reclaimable_bytes"),
    )


def _is_live() -> Column:
    return col("is_committed") & isnull("superseded_at")


def _unused_since() -> Column:
    return coalesce("superseded_at", "modified_at")


def _is_expired(cutoff: datetime) -> Column:
    return ~_is_live() & (_unused_since() < instant(cutoff))
