"""Event feed audits: duplicate counts per file, conflicting duplicates and hash mismatches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, min_by, struct, when

from laketier.functions.columns import order_keys_strings_last
from laketier.operators.timeline import Timeline


def duplicate_counts_by_file(
    events_df: DataFrame,
    keys: Sequence[str],
    arrival_cols: Sequence[str],
    file_col: str,
    time_col: str,
) -> DataFrame:
    """Count the first occurrences and the duplicate rows in each file.

    ``keys`` identify an event and ``arrival_cols`` starts with the landing time. Rows are counted
    per event and file before the first arrival is selected, which avoids a join back to the events.
    """
    keys = order_keys_strings_last(events_df, keys)
    event_file_counts_df = events_df.groupBy(*keys, file_col).agg(
        F.min(struct(*arrival_cols)).alias("first"), count("*").alias("copies")
    )
    first_arrivals_df = event_file_counts_df.groupBy(*keys).agg(
        min_by(struct(file_col, "copies"), "first").alias("kept")
    )
    dedup_counts_df = first_arrivals_df.groupBy(f"kept.{file_col}").agg(
        count("*").alias("kept_rows"),
        F.sum(col("kept.copies") - 1).alias("repeats_within"),
    )
    totals_df = events_df.groupBy(file_col).agg(
        F.min(arrival_cols[0]).alias("first_landed"),
        count("*").alias("row_count"),
        F.min(time_col).alias("oldest_event"),
        F.max(time_col).alias("newest_event"),
    )
    return (
        totals_df.join(dedup_counts_df, file_col, "left")
        .fillna(0, ["kept_rows", "repeats_within"])
        .selectExpr(
            file_col,
            "first_landed",
            "row_count",
            "kept_rows",
            "repeats_within",
            "row_count - kept_rows - repeats_within AS repeats_across",
            "oldest_event",
            "newest_event",
            "kept_rows = 0 AS is_redundant",
        )
    )


def find_conflicting_duplicates(
    events_df: DataFrame,
    keys: Sequence[str],
    arrival_cols: Sequence[str],
    payload_cols: Sequence[str],
) -> DataFrame:
    """Return events whose duplicates differ in payload, with the ``first`` and ``last`` arrival."""
    arrival_order = struct(*arrival_cols)
    variants_df = events_df.groupBy(
        *order_keys_strings_last(events_df, keys), *payload_cols
    ).agg(
        count("*").alias("copies"),
        F.min(arrival_order).alias("first"),
        F.max(arrival_order).alias("last"),
    )
    return (
        variants_df.groupBy(*order_keys_strings_last(events_df, keys))
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            (min_by("last", "first") != F.max("last")).alias("last_differs"),
        )
        .where(col("variants") > 1)
    )


def find_hash_mismatches(
    events_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    payload_cols: Sequence[str],
    hash_column: str,
) -> DataFrame:
    """Return rows where the hash or the payload, but not both, changed from the key's previous row.

    ``finding`` is ``hidden_change`` if only the payload changed and ``false_change`` if only the
    hash did. ``previous`` holds the order columns of the previous row.
    """
    payload = struct(*payload_cols)
    row_hash = col(hash_column)
    row_state = struct(
        payload.alias("state"),
        row_hash.alias("hash"),
        struct(*order_cols).alias("position"),
    )
    same_hash = row_hash.eqNullSafe(col("_before.hash"))
    return (
        Timeline.of(events_df, keys, order_cols)
        .preceding("_before", row_state)
        .where((payload == col("_before.state")) != same_hash)
        .rows()
        .withColumns(
            {
                "previous": col("_before.position"),
                "finding": when(same_hash, "hidden_change").otherwise("false_change"),
                "has_null_hash": row_hash.isNull() | isnull("_before.hash"),
            }
        )
        .drop("_before")
    )
