"""Audit and repair the validity intervals of an SCD Type 2 dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from laketier.functions.columns import all_not_null, any_of, is_true
from laketier.operators.history import DimensionSpec
from laketier.operators.timeline import Timeline


def find_integrity_violations(
    history: DataFrame, dimension: DimensionSpec
) -> DataFrame:
    """Return one row per key with invalid intervals or without exactly one current version."""
    start = col(dimension.start)
    end = col(dimension.end)
    next_start = col("_next_start")
    violations = {
        "gap_count": end < next_start,
        "overlap_count": next_start.isNotNull() & (end.isNull() | (end > next_start)),
        "reversed_count": end < start,
        "flag_mismatches": col(dimension.current) != end.isNull(),
    }
    return (
        _build_version_timeline(history, dimension)
        .following("_next_start", start)
        .rows()
        .groupBy(*dimension.keys)
        .agg(
            count("*").alias("versions"),
            count_if(dimension.current).alias("current_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
        .where(
            (col("current_rows") != 1) | any_of(col(name) > 0 for name in violations)
        )
    )


def repair_intervals(history: DataFrame, dimension: DimensionSpec) -> DataFrame:
    """Make each key's intervals contiguous, mark its last version current and add ``was_changed``.

    Of versions with the same start, only the last is kept. Rows with a null key are unchanged.
    """
    next_start = col("_next_start")
    corrected_values = dimension.ending(next_start)
    was_changed = any_of(
        ~value.eqNullSafe(col(name)) for name, value in corrected_values.items()
    )
    repaired = (
        _build_version_timeline(history, dimension)
        .following("_next_start", dimension.start)
        .where(~next_start.eqNullSafe(col(dimension.start)))
        .rows()
        .withColumns({**corrected_values, "was_changed": was_changed})
        .drop("_next_start")
    )
    null_key_rows = _get_null_key_rows(history, dimension).withColumn(
        "was_changed", lit(False)
    )
    return repaired.unionByName(null_key_rows)


def collapse_unchanged(
    history: DataFrame, dimension: DimensionSpec, tracked: Sequence[str]
) -> DataFrame:
    """Collapse consecutive versions with equal ``tracked`` values and add ``versions_folded``.

    Each group keeps its first row, with the end time and current flag of its last. A gap between
    intervals starts a new group.
    """
    state = struct(*tracked)
    sort_key = struct(*dimension.order)
    state_and_end = struct(state.alias("state"), col(dimension.end).alias("end"))
    has_gap = is_true(col("_before.end") < col(dimension.start))
    group_start = when(has_gap | ~state.eqNullSafe(col("_before.state")), sort_key)
    groups = (
        _build_version_timeline(history, dimension)
        .preceding("_before", state_and_end)
        .last_before("_opened", group_start)
        .rows()
        .groupBy(*dimension.keys, coalesce(group_start, col("_opened")))
        .agg(
            min_by(struct(*history.columns), sort_key).alias("first"),
            max_by(struct(dimension.end, dimension.current), sort_key).alias("last"),
            count("*").alias("versions_folded"),
        )
    )
    closing_cols = (dimension.end, dimension.current)
    columns = [
        f"{'last' if name in closing_cols else 'first'}.{name}"
        for name in history.columns
    ]
    null_key_rows = _get_null_key_rows(history, dimension).withColumn(
        "versions_folded", lit(1)
    )
    return groups.select(*columns, "versions_folded").unionByName(null_key_rows)


def get_attribute_changes(
    history: DataFrame, dimension: DimensionSpec, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per attribute change between consecutive versions, with values as strings."""
    candidates = [
        struct(
            lit(name).alias("attribute"),
            col(f"_before.{name}").cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in attributes
    ]
    return (
        _build_version_timeline(history, dimension)
        .preceding("_before", struct(*attributes))
        .where(isnotnull("_before"))
        .rows()
        .select(
            dimension.version_key,
            *dimension.keys,
            col(dimension.start).alias("changed_at"),
            inline(array(*candidates)),
        )
        .where(~equal_null("old_value", "new_value"))
    )


def _build_version_timeline(history: DataFrame, dimension: DimensionSpec) -> Timeline:
    return Timeline.of(
        history.where(all_not_null(dimension.keys)), dimension.keys, dimension.order
    )


def _get_null_key_rows(history: DataFrame, dimension: DimensionSpec) -> DataFrame:
    return history.where(~all_not_null(dimension.keys))
