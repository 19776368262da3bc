"""Merge operations on stored tables.

Each creates the target table if missing. If the target is much larger than the batch, only files
containing a batch key are rewritten. Files are clustered by key, so adjacent keys touch few files.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from laketier.operators.dedup import deduplicate_changes
from laketier.operators.merge import apply_changes, require_unique_keys, upsert
from laketier.operators.skew import sparse_lookup_join, semi_join
from laketier.sizing import should_prune, exceeds_prune_ratio, is_large, is_small
from laketier.sources.scratch import scratch_scope, materialize_if_needed
from laketier.sources.sized import partition_by_key_range
from laketier.sources.table import Batch, Table, Transform

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def merge_into(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    merge_fn: Merge,
    batch: Batch | None = None,
    *,
    first_load: Transform = lambda df: df,
    among: str | None = None,
    nulls_match: bool = False,
    spare_files: bool = False,
) -> None:
    """Replace target rows with ``merge_fn(target, source)``, or create the table via ``first_load``.

    ``merge_fn`` must not modify or depend on rows whose key is absent from the source, since they
    may be pruned. If ``among`` is set, the same applies to rows where that column is not true.
    ``spare_files`` forces file pruning even when a full rewrite would be faster.
    """
    if table.has(batch):
        return
    table.sorted_by = table.sorted_by or keys
    partition_col = table.split_by or table.version().split_by

    def partition_for_write(df: DataFrame) -> DataFrame:
        if is_small(df):
            return df
        return partition_by_key_range(
            df, [partition_col, *table.sorted_by] if partition_col else table.sorted_by
        )

    if not table.exists():
        table.replace(partition_for_write(first_load(source_df)), batch)
        return

    def filter_candidates(df: DataFrame) -> DataFrame:
        return df.where(among) if among else df

    def filter_matches(df: DataFrame) -> DataFrame:
        return semi_join(filter_candidates(df), source_df, keys, nulls_match)

    with scratch_scope():
        target_df, affected_files = table.read(), None
        if is_large(target_df) or exceeds_prune_ratio(target_df, source_df):
            # The true size of a filtered or aggregated source is only known once materialized.
            source_df = materialize_if_needed(source_df)
        if (
            spare_files
            or partition_col in keys
            or exceeds_prune_ratio(target_df, source_df)
        ):
            affected_files = table.files_holding(filter_matches)
        elif among and not is_small(target_df):
            affected_files = table.files_holding(filter_candidates)
        table.rewrite(
            lambda df: partition_for_write(merge_fn(df, source_df)),
            affected_files,
            batch,
        )


def upsert_into(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    batch: Batch | None = None,
    *,
    newest_by: Sequence[str] = (),
    evolve: bool = False,
    update_if: Column | None = None,
) -> None:
    """Upsert the latest source row per key, ordered by ``newest_by``.

    Without ``newest_by``, duplicate source keys raise ``DuplicateKeyError`` before anything
    is written. See ``operators.merge.upsert`` for the other options.
    """
    if newest_by:
        source_df = deduplicate_changes(source_df, keys, newest_by)
    else:
        require_unique_keys(source_df, keys)
    merge_fn = partial(upsert, keys=keys, evolve=evolve, update_if=update_if)
    merge_into(table, source_df, keys, merge_fn, batch)


def apply_changes_into(
    table: Table, changes_df: DataFrame, keys: Sequence[str], batch: Batch | None = None
) -> None:
    """Apply ``get_latest_changes`` output: delete keys flagged ``is_delete`` and upsert the rest."""
    is_delete = col("is_delete")
    merge_into(
        table,
        changes_df,
        keys,
        partial(apply_changes, keys=keys, is_delete=is_delete),
        batch,
        first_load=lambda df: df.where(~is_delete).drop("is_delete"),
    )


def merge_aggregates_into(
    table: Table,
    partials_df: DataFrame,
    keys: Sequence[str],
    combine_fn: Transform,
    batch: Batch | None = None,
) -> None:
    """Merge a batch's partial aggregates into the table; ``combine_fn`` reaggregates by ``keys``."""

    def merge_partials(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        if not should_prune(target_df, source_df):
            return combine_fn(target_df.unionByName(source_df))
        matched_df, unmatched_df = (
            sparse_lookup_join(
                target_df, source_df.select(*keys), keys, how, nulls_match=True
            )
            for how in ("left_semi", "left_anti")
        )
        return combine_fn(matched_df.unionByName(source_df)).unionByName(unmatched_df)

    merge_into(table, partials_df, keys, merge_partials, batch, nulls_match=True)
