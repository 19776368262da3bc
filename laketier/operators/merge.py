"""Operators that merge a source batch into a target and return the target's new contents.

Keys are compared with ``=``, so null keys never match. The source must have at most one row per
key (see ``deduplicate_changes`` and ``require_unique_keys``); the target may have duplicate keys.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from laketier.functions.columns import (
    all_not_null,
    if_else,
    column_named,
    is_true,
    override_columns_when,
    quoted,
)
from laketier.functions.shapes import align_to_schema, add_missing_columns
from laketier.operators.skew import (
    hot_keys,
    join_on,
    prune_by_keys,
    sparse_lookup_join,
    anti_join,
)
from laketier.sizing import should_prune
from laketier.sources.scratch import materialize_if_needed

# Audit columns holding the numbers of the merges that inserted and last updated a row.
INSERTED_BY = "inserted_by_merge"
UPDATED_BY = "updated_by_merge"
_SOURCE, _IS_STORED = "_source", "_is_stored"


class DuplicateKeyError(ValueError):
    """Raised when a merge source has duplicate keys, making the result nondeterministic."""


def source_col(name: str) -> Column:
    """Reference a source column in a merge clause. Unqualified names refer to the target."""
    return expr(f"{_SOURCE}.{quoted(name)}")


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    update: Mapping[str, Column],
    insert: Mapping[str, Column],
    among: Column | None = None,
    update_if: Column | None = None,
) -> DataFrame:
    """Apply the equivalent of a SQL ``MERGE`` with one update and one insert clause.

    A source row matches the target rows that have the same key and satisfy ``among``. Matched rows
    that satisfy ``update_if`` get the ``update`` values. Unmatched source rows are inserted with
    the ``insert`` values, and nulls in the remaining columns.
    """
    is_new = isnull(_IS_STORED)
    is_updated = (
        isnotnull(_SOURCE) if update_if is None else isnotnull(_SOURCE) & update_if
    )
    null = lit(None)
    target_exprs = {
        name: column_named(name) for name in target.columns
    } | override_columns_when(update, is_updated)
    output_exprs = {
        name: if_else(is_new, insert.get(name, null), target_exprs.get(name, null))
        for name in (*target_exprs, *insert)
    }
    joined_df = _outer_join_source(
        target if among is None else target.where(among), source, keys
    )
    merged_df = joined_df.withColumns(output_exprs).selectExpr(
        *map(quoted, output_exprs)
    )
    if among is None:
        return merged_df
    return merged_df.unionByName(
        target.where(~is_true(among)), allowMissingColumns=True
    )


def update_matched(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    condition: Column,
) -> DataFrame:
    """Return all target rows, applying ``values`` to matched rows that satisfy ``condition``."""
    assignments = override_columns_when(values, isnotnull(_SOURCE) & condition)
    return _join_source(target, source, keys).withColumns(assignments).drop(_SOURCE)


def get_unmatched_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target."""
    return anti_join(source, prune_by_keys(target, source, keys), keys)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    evolve: bool = False,
    update_if: Column | None = None,
    number: int | None = None,
) -> DataFrame:
    """Apply an SCD Type 1 merge: overwrite matched rows, even with nulls, and insert new keys.

    Target-only columns keep their values. Source-only columns are added if ``evolve`` enables
    schema evolution and ignored otherwise. If ``number`` is given, it is recorded in the audit
    columns of inserted and updated rows for ``merge_action`` to read. Other rows are unchanged.
    """
    if evolve and not set(source.dtypes) <= set(target.dtypes):
        target = add_missing_columns(target, source.schema)
        source = align_to_schema(
            source, target.select(*map(quoted, source.columns)).schema
        )
    values = {
        name: source_col(name) for name in source.columns if name in target.columns
    }
    update, insert = dict(values), dict(values)
    if number is not None:
        target = add_missing_columns(
            target, StructType.fromDDL(f"{INSERTED_BY} long, {UPDATED_BY} long")
        )
        insert[INSERTED_BY] = update[UPDATED_BY] = lit(number)
    return merge(
        target, source, keys, update=update, insert=insert, update_if=update_if
    )


def merge_action(number: int) -> Column:
    """Label each row as inserted, updated or kept by the latest numbered ``upsert``."""
    when_inserted = when(col(INSERTED_BY) == number, "inserted")
    return when_inserted.when(col(UPDATED_BY) == number, "updated").otherwise("kept")


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], is_delete: Column
) -> DataFrame:
    """Apply each key's final CDC change: a delete removes its rows, any other change replaces them.

    The result has the target's columns, and one row for each replaced key.
    """
    upserts_df = changes.where(~is_true(is_delete)).select(*map(quoted, target.columns))
    return sparse_lookup_join(
        target, changes.select(*keys), keys, "left_anti"
    ).unionByName(upserts_df)


def require_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` if a non-null key occurs more than once."""
    counts_df = (
        source.where(all_not_null(keys)).groupBy(*keys).agg(count("*").alias("_rows"))
    )
    duplicate_key = counts_df.where(col("_rows") > 1).select(*keys).first()
    if duplicate_key is not None:
        raise DuplicateKeyError(
            f"the merge source repeats keys, such as {duplicate_key.asDict()}"
        )


def key_conflicts(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys duplicated on either side, with row counts and the type of merge conflict."""
    combined_df = source.select(*keys, lit(True).alias("is_source")).unionByName(
        target.select(*keys, lit(False).alias("is_source"))
    )
    counts_df = (
        combined_df.where(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            count_if("is_source").alias("source_rows"),
            count_if(~col("is_source")).alias("target_rows"),
        )
    )
    conflict_type = (
        when(col("source_rows") <= 1, "duplicate_target")
        .when(col("target_rows") > 0, "ambiguous_update")
        .otherwise("duplicate_insert")
    )
    return counts_df.where("source_rows > 1 OR target_rows > 1").withColumn(
        "verdict", conflict_type
    )


def _join_source(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    packed_source_df = source.where(all_not_null(keys)).select(
        *keys, struct("*").alias(_SOURCE)
    )
    return sparse_lookup_join(target, packed_source_df, keys)


def _outer_join_source(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each target row with its matching source row, if any, plus unmatched source rows.

    A full outer join reads both sides once, but it shuffles the whole target even for a small
    batch, and cannot split a heavily skewed target key. Those cases use a left join and an anti
    join instead.
    """
    flagged_target_df = target.withColumn(_IS_STORED, lit(True))
    has_key = all_not_null(keys)
    source_struct = struct("*").alias(_SOURCE)
    if should_prune(target, source) or hot_keys(target.where(has_key), keys):
        source = materialize_if_needed(source)
        unmatched_df = get_unmatched_rows(source, target, keys).select(source_struct)
        return _join_source(flagged_target_df, source, keys).unionByName(
            unmatched_df, allowMissingColumns=True
        )
    # Null keys never match, so salt them to avoid shuffling them all to one task.
    salt = when(has_key, 0).otherwise(spark_partition_id()).alias("_salt")
    packed_source_df = source.select(*keys, salt, source_struct)
    return join_on(
        flagged_target_df.select("*", salt), packed_source_df, [*keys, "_salt"], "full"
    )
