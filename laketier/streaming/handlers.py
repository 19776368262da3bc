"""Handlers that write a feed's micro-batches to a table with exactly-once semantics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from laketier.functions.columns import all_not_null, is_true
from laketier.operators.aggregates import sum_partial_aggregates
from laketier.operators.change_feed import DELETE, PREIMAGE
from laketier.operators.dedup import (
    first_per_key,
    deduplicate_incremental,
    last_per_key,
)
from laketier.operators.skew import lookup_join, prune_by_keys
from laketier.plans.maintenance import compact
from laketier.plans.merging import merge_aggregates_into, apply_changes_into
from laketier.sources.scratch import materialize_if_needed
from laketier.sources.table import Batch, Table, Transform
from laketier.streaming.feed import Handler

BATCHES_PER_COMPACTION = 16


def with_compaction(table: Table, handler: Handler) -> Handler:
    """Wrap a ``handler`` that writes to ``table`` so that the table is compacted periodically."""

    def process_batch(df: DataFrame, batch: Batch) -> None:
        handler(df, batch)
        if (batch.number + 1) % BATCHES_PER_COMPACTION == 0:
            compact(table)

    return process_batch


def deduplicating_handler(
    table: Table, keys: Sequence[str], time_col: str, order: Sequence[str]
) -> Handler:
    """Return a handler that appends the first row by ``order`` for each key not yet in the table.

    Rows are deduplicated against the table itself, so keys never expire and no state store is
    needed. ``time_col`` is the timestamp column among the keys. Key comparison is null-safe.
    """

    def process_batch(df: DataFrame, batch: Batch) -> None:
        if table.exists():
            table.append(
                deduplicate_incremental(df, table.read(), keys, order, time_col), batch
            )
        else:
            table.append(first_per_key(df, keys, order), batch)

    return process_batch


def upsert_latest_handler(
    table: Table, keys: Sequence[str], order: Sequence[str]
) -> Handler:
    """Return a handler that upserts the latest row by ``order`` for each non-null key.

    Rows may arrive out of order. The ``arrivals`` column counts the rows received for each key.
    """

    def get_latest_records(df: DataFrame) -> DataFrame:
        return last_per_key(df, keys, order, summed=["arrivals"])

    def process_batch(df: DataFrame, batch: Batch) -> None:
        valid_df = df.where(all_not_null(keys)).withColumn("arrivals", lit(1))
        merge_aggregates_into(
            table, get_latest_records(valid_df), keys, get_latest_records, batch
        )

    return process_batch


def running_totals_handler(
    table: Table, keys: Sequence[str], aggregate: Transform
) -> Handler:
    """Return a handler that adds each batch's aggregates to the table's running totals.

    ``aggregate`` must return ``keys`` and the columns to sum.
    """

    def process_batch(df: DataFrame, batch: Batch) -> None:
        merge_aggregates_into(
            table,
            aggregate(df),
            keys,
            lambda partials: sum_partial_aggregates(partials, keys),
            batch,
        )

    return process_batch


def enrichment_handler(
    table: Table, lookup_df: DataFrame, keys: Sequence[str]
) -> Handler:
    """Return a handler that left-joins each batch to ``lookup_df`` and appends the result.

    ``lookup_df`` must have at most one row per join key.
    """
    lookup_df = materialize_if_needed(lookup_df)

    def process_batch(df: DataFrame, batch: Batch) -> None:
        table.append(lookup_join(df, prune_by_keys(lookup_df, df, keys), keys), batch)

    return process_batch


def replication_handler(table: Table, keys: Sequence[str], keep: Column) -> Handler:
    """Return a handler that replicates a change feed into ``table``.

    The table holds only the rows that satisfy ``keep``, each with its ``commit_version``.
    """
    change_type = col("change_type")

    def process_batch(df: DataFrame, batch: Batch) -> None:
        latest_df = last_per_key(
            df.where(change_type != PREIMAGE), keys, ["commit_version"]
        )
        changes_df = latest_df.withColumn(
            "is_delete", (change_type == DELETE) | ~is_true(keep)
        )
        apply_changes_into(table, changes_df.drop("change_type"), keys, batch)

    return process_batch
