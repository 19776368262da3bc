"""Approximate statistics based on sketches whose size is independent of the row count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
)

from laketier.functions.clock import utc_date

# 2**14 buckets: a standard error of 0.8% from a sketch of about 8 kB.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def column_profile(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Profile columns per group in one scan: exact row and null counts, and ``approx_distinct``."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            hll_sketch_estimate(_distinct_sketch(name)).alias("approx_distinct"),
        )
        for name in columns
    ]
    grouped_df = df.groupBy(group_col).agg(array(*profiles).alias("profiles"))
    return grouped_df.select(group_col, inline("profiles"))


def quantiles(
    df: DataFrame, group_col: str, value_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute each group's ``row_count``, named approximate quantiles and ``maximum``."""
    grouped_df = df.groupBy(group_col).agg(
        count("*").alias("row_count"),
        percentile_approx(
            value_col, list(probabilities.values()), QUANTILE_ACCURACY
        ).alias("estimates"),
        F.max(value_col).alias("maximum"),
    )
    estimates = [
        col("estimates")[index].alias(name) for index, name in enumerate(probabilities)
    ]
    return grouped_df.select(group_col, "row_count", *estimates, "maximum")


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Return the keys in at least ``share`` of the rows, with ``key_rows`` and ``total_rows``.

    Rows with a null key are ignored. A frequent-items pass finds at most ``2 / share`` candidates,
    and a second scan counts only those. Neither pass shuffles the long tail of keys.
    """
    keys_df = df.select(key).dropna()
    (candidates,) = keys_df.freqItems([key], support=share / 2).first()
    candidate_key = when(col(key).isin(candidates), col(key))
    counts_df = keys_df.groupBy(candidate_key.alias(key)).agg(
        count("*").alias("key_rows")
    )
    summary_df = counts_df.agg(
        collect_list(struct(key, "key_rows")).alias("counts"),
        F.sum("key_rows").alias("total_rows"),
    )
    return summary_df.select(inline("counts"), "total_rows").where(
        isnotnull(key) & (col("key_rows") / col("total_rows") >= share)
    )


def daily_sketches(events_df: DataFrame, time_col: str, key: str) -> DataFrame:
    """Compute ``row_count`` and a mergeable HLL ``sketch`` of distinct keys per ``event_date``."""
    return (
        events_df.dropna(subset=[time_col, key])
        .groupBy(utc_date(time_col).alias("event_date"))
        .agg(count("*").alias("row_count"), _distinct_sketch(key).alias("sketch"))
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine ``daily_sketches`` that have the same ``keys``."""
    return sketches.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), hll_union_agg("sketch").alias("sketch")
    )


def rolling_distinct_estimates(sketches: DataFrame, window_days: int) -> DataFrame:
    """Estimate distinct key counts for each date in ``daily_sketches``.

    ``on_date`` covers that date alone and ``in_window`` covers the trailing ``window_days`` days.
    """
    is_same_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(
            F.max(when(is_same_day, col("row_count"))).alias("row_count"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias("on_date"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("in_window"),
        )
        .where(isnotnull("row_count"))
    )


def _distinct_sketch(name: str) -> Column:
    # Hash first so the sketch accepts any type and counts empty strings, which it otherwise skips.
    return hll_sketch_agg(when(isnotnull(name), xxhash64(name)), HLL_PRECISION)
