"""Deduplication to one row per key.

Each task deduplicates map-side before the shuffle, so even a hot key with a third of all rows
shuffles only one row per task. Spark does this for aggregates and for top-1 window filters.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, xxhash64

from laketier.functions.columns import (
    all_not_null,
    struct_of,
    quoted,
    order_keys_strings_last,
)
from laketier.operators.skew import hot_keys
from laketier.operators.time_filter import build_time_predicate
from laketier.sizing import exceeds_prune_ratio, is_small, sort_partition_count


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order`` for each key. Null is treated as a regular key value."""
    return _top_row_per_key(df, keys, order, "ASC")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """Return the last row by ``order`` for each key. Null is treated as a regular key value.

    Nulls in ``order`` sort as oldest. The ``summed`` columns are summed over all rows of the key.
    """
    if not summed:
        return _top_row_per_key(df, keys, order, "DESC")
    value_cols = [name for name in df.columns if name not in (*keys, *summed)]
    grouped = df.groupBy(*order_keys_strings_last(df, keys)).agg(
        max_by(struct_of(value_cols), struct_of(order)).alias("_last"),
        *(F.sum(name).alias(name) for name in summed),
    )
    return grouped.selectExpr(*keys, *summed, "_last.*").selectExpr(
        *map(quoted, df.columns)
    )


def deduplicate_changes(
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate a change batch for merging: keep the latest row per key and all null-key rows.

    A null key does not identify a record, so such rows cannot supersede each other.
    """
    has_key = all_not_null(keys)
    latest = last_per_key(changes.where(has_key), keys, order, summed)
    return latest.unionByName(changes.where(~has_key))


def deduplicate_change_log(
    changes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like ``deduplicate_changes``, for a full change log whose files are too large to sort per task.

    Rows are repartitioned by key first, with a partition count based on the log's size. Only hot
    keys, which would skew those partitions, are deduplicated map-side.
    """
    if is_small(changes):
        return deduplicate_changes(changes, keys, order)
    is_regular_key = all_not_null(keys) & ~xxhash64(*keys).isin(
        list(hot_keys(changes, keys))
    )
    repartitioned = changes.where(is_regular_key).repartition(
        sort_partition_count(changes), *keys
    )
    hot_or_null_key_rows = deduplicate_changes(
        changes.where(~is_regular_key), keys, order
    )
    return last_per_key(repartitioned, keys, order).unionByName(hot_or_null_key_rows)


def deduplicate_incremental(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time: str,
) -> DataFrame:
    """Return the first ``incoming`` row for each key that is not already in ``existing``.

    ``time`` is the timestamp column in ``keys``. A large ``existing`` table is pruned to the time
    ranges in ``incoming``, so the cost scales with the batch rather than the table's history.
    """
    existing_keys = existing.select(*keys)
    if exceeds_prune_ratio(existing, incoming):
        existing_keys = existing_keys.where(build_time_predicate(incoming, time, time))
    # Existing keys have a null ``_is_new``, so they sort before all incoming rows.
    combined = incoming.withColumn("_is_new", lit(True)).unionByName(
        existing_keys, allowMissingColumns=True
    )
    return (
        first_per_key(combined, keys, ["_is_new", *order])
        .where("_is_new")
        .drop("_is_new")
    )


def _top_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], direction: str
) -> DataFrame:
    partition_by = ", ".join(map(quoted, order_keys_strings_last(df, keys)))
    order_by = ", ".join(f"{quoted(name)} {direction}" for name in order)
    rank_expr = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS _rank"
    )
    return df.selectExpr("*", rank_expr).where("_rank = 1").drop("_rank")
