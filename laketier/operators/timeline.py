"""Skew-resistant window functions that distribute hot keys across tasks.

A standard window sorts all rows of a key in a single task. Here, hot keys are split into
contiguous segments at sampled split points. The window runs within each segment, and cross-segment
values come from an aggregate with one row per segment. Results are exact regardless of the split
points. Without hot keys, the plan is a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    named_struct,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from laketier.functions.clock import JSON_TIMESTAMP_OPTIONS
from laketier.functions.columns import order_keys_strings_last
from laketier.operators import skew
from laketier.sizing import is_small, shuffle_partition_count

# Together with the number of hot keys, this bounds the size of the broadcast segment aggregates.
MAX_SPLIT_POINTS = 8_192
_IS_HOT, _SEGMENT = "_is_hot", "_segment"


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    Each window method adds one column and returns a new timeline. Chained calls share one shuffle::

        Timeline.of(events, ["id"], ["time", "row_id"]).following("until", "time").rows()
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Timeline:
        keys = order_keys_strings_last(df, keys)
        return cls(
            df if is_small(df) else _segment_hot_keys(df, keys, order_by),
            keys,
            order_by,
        )

    def rows(self) -> DataFrame:
        return self.frame.drop(_IS_HOT, _SEGMENT)

    def where(self, condition: Column) -> Timeline:
        """Filter rows. Subsequent window functions see only the remaining rows."""
        return replace(self, frame=self.frame.where(condition))

    def preceding(self, name: str, value: Column | str) -> Timeline:
        """Add ``value`` from the key's previous row (lag), or null for its first row."""
        return self._neighbour(name, value, lag, max_by)

    def following(self, name: str, value: Column | str) -> Timeline:
        """Add ``value`` from the key's next row (lead), or null for its last row."""
        return self._neighbour(name, value, lead, min_by)

    def last_before(self, name: str, value: Column | str) -> Timeline:
        """Add the last non-null ``value`` over the key's preceding rows."""
        sort_key = when(isnotnull(value), struct(*self.order))
        return self._scan(
            name,
            value,
            lambda column, window: last(column, ignorenulls=True).over(
                _preceding_window(window)
            ),
            max_by(value, sort_key),
            coalesce,
        )

    def max_before(self, name: str, value: Column | str) -> Timeline:
        """Add the maximum non-null ``value`` over the key's preceding rows."""
        return self._scan(
            name,
            value,
            lambda column, window: F.max(column).over(_preceding_window(window)),
            F.max(value),
            greatest,
        )

    def sum_before(self, name: str, value: Column | str) -> Timeline:
        """Add the sum of ``value`` over the key's preceding rows, or 0 for its first row."""
        return self._scan(
            name,
            value,
            lambda column, window: coalesce(
                F.sum(column).over(_preceding_window(window)), lit(0)
            ),
            F.sum(value),
            lambda local_sum, prior_sum: local_sum + coalesce(prior_sum, lit(0)),
        )

    def _neighbour(
        self,
        name: str,
        value: Column | str,
        offset_fn: Callable,
        boundary_agg: Callable,
    ) -> Timeline:
        # Wrap the value in a struct to distinguish a null value from a segment boundary.
        wrapped = named_struct(lit("value"), value)
        shifted = self._scan(
            name,
            wrapped,
            lambda column, window: offset_fn(column).over(window),
            boundary_agg(wrapped, struct(*self.order)),
            coalesce,
        )
        return replace(self, frame=shifted.frame.withColumn(name, col(f"{name}.value")))

    def _scan(
        self,
        name: str,
        value: Column | str,
        window_fn: Callable[[Column | str, WindowSpec], Column],
        segment_agg: Column,
        combine_fn: Callable[[Column, Column], Column],
    ) -> Timeline:
        """Apply ``window_fn`` within segments and across their aggregates, then combine both."""
        if _SEGMENT not in self.frame.columns:
            key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return replace(
                self, frame=self.frame.withColumn(name, window_fn(value, key_window))
            )

        segment_keys = [*self.keys, _SEGMENT]
        cross_segment_window = Window.partitionBy(*self.keys).orderBy(_SEGMENT)
        # Partition by the flag so a later step's hot-key filter can be pushed below this window.
        segment_window = Window.partitionBy(*segment_keys, _IS_HOT).orderBy(*self.order)
        carry_df = (
            self.frame.where(_IS_HOT)
            .groupBy(_SEGMENT, *self.keys)
            .agg(segment_agg.alias("_summary"))
            .select(
                *segment_keys,
                window_fn("_summary", cross_segment_window).alias("_outside"),
            )
        )
        local_df = self.frame.withColumn(name, window_fn(value, segment_window))
        joined_df = skew.join_on(
            local_df, broadcast(carry_df), segment_keys, "left", nulls_match=True
        )
        combined_df = joined_df.withColumn(name, combine_fn(col(name), col("_outside")))
        return replace(self, frame=combined_df.drop("_outside"))


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _segment_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign segment IDs to hot-key rows and null to the rest. No-op without hot keys."""
    sort_key = struct(xxhash64(*keys).alias("_key"), *order_by)
    sample_df = skew.sample_keys(df, keys, sort_key.alias("position")).persist()
    try:
        hot_keys = skew.frequent_keys(sample_df)
        splits = _compute_split_points(sample_df, hot_keys) if hot_keys else []
    finally:
        sample_df.unpersist()
    if not splits:
        return df

    splits_type = ArrayType(sample_df.schema["position"].dataType)
    sorted_splits = from_json(
        lit(f"[{','.join(splits)}]"), splits_type, JSON_TIMESTAMP_OPTIONS
    )
    is_hot = xxhash64(*keys).isin(*hot_keys)
    segment_id = col(_SEGMENT)
    df = df.withColumns(
        {_IS_HOT: is_hot, _SEGMENT: when(is_hot, 0), "_position": sort_key}
    )
    # Binary search for the number of split points before the row, unrolled for Spark codegen.
    for bit in reversed(range(len(splits).bit_length())):
        is_after_split = get(sorted_splits, segment_id + (2**bit - 1)) < col(
            "_position"
        )
        df = df.withColumn(
            _SEGMENT, segment_id + when(is_after_split, 2**bit).otherwise(0)
        )
    return df.drop("_position")


def _compute_split_points(
    sample_df: DataFrame, hot_key_counts: dict[int, int]
) -> list[str]:
    """Return evenly spaced split points for the hot keys as JSON strings, in ascending order."""
    target_splits = min(
        MAX_SPLIT_POINTS, 4 * shuffle_partition_count(sample_df.sparkSession)
    )
    fraction = min(
        1.0, target_splits * skew.SAMPLES_PER_TASK / sum(hot_key_counts.values())
    )
    rank = row_number().over(Window.partitionBy("key").orderBy("position"))
    splits_df = (
        sample_df.where(col("key").isin(*hot_key_counts))
        .sample(fraction, seed=0)
        .withColumn("rank", rank)
        .where(col("rank") % skew.SAMPLES_PER_TASK == skew.SAMPLES_PER_TASK // 2)
        .orderBy("position")
        .select(to_json("position", JSON_TIMESTAMP_OPTIONS))
    )
    return [split for (split,) in splits_df.take(MAX_SPLIT_POINTS)]
