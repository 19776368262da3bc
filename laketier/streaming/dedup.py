"""Streaming deduplication with bounded state."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, isnotnull, lit, timestamp_millis


def deduplicate_within_watermark(
    stream: DataFrame,
    keys: Sequence[str],
    time_col: str,
    delay: timedelta,
    pre_deduplicate: bool = False,
) -> DataFrame:
    """Deduplicate on ``keys`` and ``time_col``, keeping state for the last ``delay`` of event time.

    Rows more than ``delay`` behind the latest event may be dropped, and rows with a null event time
    always are. Duplicates are never emitted. Set ``pre_deduplicate`` if the source can repeat one
    event millions of times; note that this sends all rows through Python.
    """
    valid_df = stream.where(isnotnull(time_col))
    # Spark's watermark starts at the epoch and would drop older rows even at the stream's start.
    clamped_time = greatest(time_col, timestamp_millis(lit(1)))
    return (
        (
            _deduplicate_arrow_batches(valid_df, [*keys, time_col])
            if pre_deduplicate
            else valid_df
        )
        .withColumn("_event_time", clamped_time)
        .withWatermark(
            "_event_time", f"{delay // timedelta(milliseconds=1)} milliseconds"
        )
        .dropDuplicates([*keys, time_col, "_event_time"])
        .drop("_event_time")
    )


def _deduplicate_arrow_batches(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch, before the shuffle.

    Streaming deduplication has no map-side combine. Without this step, every copy of a heavily
    duplicated event would be shuffled to the same task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate, stream.schema)
