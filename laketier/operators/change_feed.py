"""Row-level change feeds of the inserts, updates and deletes in a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from laketier.functions.columns import all_not_null, quoted
from laketier.functions.shapes import align_to_schema, union_by_name
from laketier.operators.dedup import last_per_key
from laketier.operators.merge import INSERTED_BY, UPDATED_BY, merge_action, upsert
from laketier.operators.skew import join_on, prune_by_keys, semi_join
from laketier.sources.scratch import materialize_if_needed

INSERT, DELETE = "insert", "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"


def get_latest_changes(
    upserts: DataFrame,
    deletes: DataFrame | None,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return the latest CDC record for each non-null key, with ``is_delete`` marking deletes.

    The first column in ``order`` must be the commit time, the only ordering column required in
    ``deletes``. A delete takes precedence over an upsert with the same commit time.
    """
    changes = upserts.withColumn("is_delete", lit(False))
    if deletes is not None:
        tombstones = deletes.select(*keys, order[0], lit(True).alias("is_delete"))
        changes = changes.unionByName(tombstones, allowMissingColumns=True)
    return last_per_key(
        changes.where(all_not_null(keys)), keys, [order[0], "is_delete", *order[1:]]
    )


def change_feed_from_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the change feed from applying ``get_latest_changes`` output to a uniquely keyed table."""
    before = prune_by_keys(target, changes, keys).select(
        *keys, struct(*value_cols).alias("before")
    )
    after = changes.select(
        *keys, when(~col("is_delete"), struct(*value_cols)).alias("after")
    )
    return _explode_change_images(join_on(after, before, keys, "left"), keys)


def change_feed_from_snapshots(
    old: DataFrame, new: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the change feed between two snapshots of a table with unique keys."""
    before = old.select(*keys, struct(*value_cols).alias("before"))
    after = new.select(*keys, struct(*value_cols).alias("after"))
    return _explode_change_images(before.join(after, list(keys), "full"), keys)


def change_feed_from_overwrite(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``change_feed_from_snapshots``, but with full-row images in the merged schema.

    Rows with a null key cannot be matched, so those that differ are emitted as deletes and inserts.
    """
    schema = union_by_name([old, new]).schema
    old = align_to_schema(old, schema)
    new = align_to_schema(new, schema)
    has_key = all_not_null(keys)
    value_cols = [quoted(name) for name in schema.names if name not in keys]
    keyed_changes = change_feed_from_snapshots(
        old.where(has_key), new.where(has_key), keys, value_cols
    )
    old = old.where(~has_key)
    new = new.where(~has_key)
    deleted = old.exceptAll(new).withColumn("change_type", lit(DELETE))
    inserted = new.exceptAll(old).withColumn("change_type", lit(INSERT))
    return union_by_name([keyed_changes, deleted, inserted])


def change_feed_from_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_if: Column | None = None,
) -> DataFrame:
    """Return the change feed of an ``upsert`` with schema evolution, using full-row images.

    Rows with a null key are emitted as inserts.
    """
    before = materialize_if_needed(semi_join(target, source, keys))
    merged = upsert(before, source, keys, evolve=True, update_if=update_if, number=1)
    after = materialize_if_needed(
        merged.withColumn("change_type", merge_action(1)).drop(INSERTED_BY, UPDATED_BY)
    )
    updated = after.where("change_type = 'updated'")
    images = {
        INSERT: after.where("change_type = 'inserted'"),
        POSTIMAGE: updated,
        PREIMAGE: semi_join(before, updated, keys),
    }
    return union_by_name(
        df.withColumn("change_type", lit(change_type))
        for change_type, df in images.items()
    )


def row_sign() -> Column:
    """Return +1 for inserts and update postimages, and -1 for deletes and update preimages."""
    return when(col("change_type").isin(INSERT, POSTIMAGE), 1).otherwise(-1)


def _explode_change_images(image_pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode ``before`` and ``after`` images into change feed rows, skipping unchanged pairs."""

    def build_image(change_type: str, image_col: str) -> Column:
        return struct(
            lit(change_type).alias("change_type"), col(image_col).alias("image")
        )

    images = (
        when(isnull("before"), array(build_image(INSERT, "after")))
        .when(isnull("after"), array(build_image(DELETE, "before")))
        .otherwise(
            array(build_image(PREIMAGE, "before"), build_image(POSTIMAGE, "after"))
        )
    )
    changed = image_pairs.where(~equal_null("before", "after"))
    return changed.select(*keys, inline(images)).select(*keys, "change_type", "image.*")
