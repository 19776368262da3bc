"""SCD Type 2 dimensions: one row per version of a key, valid over the interval [start, end)."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from laketier.functions.clock import instant
from laketier.functions.columns import all_not_null, is_true, override_columns_when
from laketier.functions.hashing import fingerprint, surrogate_key
from laketier.functions.shapes import union_by_name, add_missing_columns
from laketier.operators.dedup import last_per_key
from laketier.operators.key_filter import prefilter_by_time_bound
from laketier.operators.merge import (
    source_col,
    merge,
    get_unmatched_rows,
    update_matched,
)
from laketier.operators.skew import lookup_join, sparse_lookup_join
from laketier.operators.time_filter import build_time_predicate
from laketier.operators.timeline import Timeline
from laketier.sizing import exceeds_prune_ratio, fits_broadcast, is_small
from laketier.sources.scratch import materialize_if_needed

# ID of the batch that closed a version; null if it was closed some other way.
CLOSED_BY = "closed_by_batch"
_CLOSED_BY_SCHEMA = StructType([StructField(CLOSED_BY, LongType())])
_END_OF_TIME = "timestamp_micros(9000000000000000000)"


@dataclass(frozen=True)
class DimensionSpec:
    """The names of a dimension's business key and SCD metadata columns."""

    keys: Sequence[str]
    start: str = "effective_date"
    end: str = "expiry_date"
    current: str = "is_current"
    version_key: str = "surrogate_key"
    batch: str = "batch_id"

    @property
    def order(self) -> list[str]:
        """The sort columns for a key's versions. On conflict, the last version takes precedence."""
        return [self.start, self.version_key]

    def opening(self, start: Column) -> dict[str, Column]:
        return {self.start: start, **self.ending(lit(None).cast("timestamp"))}

    def ending(self, end: Column) -> dict[str, Column]:
        return {self.end: end, self.current: end.isNull()}

    def covers(self, timestamp: Column) -> Column:
        """Check whether a version is valid at ``timestamp``, based only on its validity interval."""
        return (col(self.start) <= timestamp) & (
            isnull(self.end) | (col(self.end) > timestamp)
        )


def create_versions(
    rows: DataFrame,
    dimension: DimensionSpec,
    start: Column,
    batch_id: int,
    identity: Sequence[str],
) -> DataFrame:
    """Convert rows to current versions. ``identity`` distinguishes rows with the same start."""
    return rows.withColumns(dimension.opening(start)).withColumns(
        {
            dimension.version_key: surrogate_key([dimension.start, *identity]),
            dimension.batch: lit(batch_id).cast("bigint"),
        }
    )


def get_current_versions(history: DataFrame, dimension: DimensionSpec) -> DataFrame:
    """Return one current version per key, deduplicating if a faulty merge has left several."""
    current = history.where(col(dimension.current) & all_not_null(dimension.keys))
    return last_per_key(current, dimension.keys, dimension.order)


def version_every_arrival(
    history: DataFrame, versions: DataFrame, dimension: DimensionSpec
) -> DataFrame:
    """Append ``versions`` from ``create_versions``, one per key, and close those they supersede."""
    closing_values = dimension.ending(source_col(dimension.start))
    updated = update_matched(
        history, versions, dimension.keys, closing_values, col(dimension.current)
    )
    return updated.unionByName(versions, allowMissingColumns=True)


def version_on_change(
    history: DataFrame,
    source: DataFrame,
    dimension: DimensionSpec,
    tracked: Sequence[str],
    at: datetime,
) -> DataFrame:
    """Merge one row per key, opening a version only where the ``tracked`` columns changed.

    A key without a current version gets one. The merge is idempotent.
    """
    state = struct(*tracked)
    is_current = col(dimension.current)
    incoming = materialize_if_needed(source).withColumn("_state", state)
    has_changed = is_current & (state != source_col("_state"))
    updated = update_matched(
        history, incoming, dimension.keys, dimension.ending(instant(at)), has_changed
    )
    current = history.where(is_current).withColumn("_state", state)
    changed = get_unmatched_rows(incoming, current, [*dimension.keys, "_state"]).drop(
        "_state"
    )
    inserts = changed.withColumns(dimension.opening(instant(at)))
    return updated.unionByName(inserts, allowMissingColumns=True)


def expire_on_match(
    history: DataFrame, versions: DataFrame, dimension: DimensionSpec
) -> DataFrame:
    """Apply a single MERGE that closes matched current versions and inserts unmatched rows.

    A matched source row is never inserted, so a key's updates alternate between close and insert.
    This reproduces tables maintained that way; ``version_every_arrival`` is the full SCD2 merge.
    """
    return merge(
        history,
        versions,
        dimension.keys,
        among=col(dimension.current),
        update={
            **dimension.ending(source_col(dimension.start)),
            dimension.batch: source_col(dimension.batch),
        },
        insert={name: source_col(name) for name in versions.columns},
    )


def expire_on_hash(
    history: DataFrame,
    source: DataFrame,
    dimension: DimensionSpec,
    hash_column: str,
    at: datetime,
) -> DataFrame:
    """Apply a single MERGE that closes versions whose hash changed and inserts only new keys.

    A changed key is left without a current version, and a null hash hides a change. This
    reproduces tables maintained that way; ``version_on_change`` is the full SCD2 merge.
    """
    return merge(
        history,
        source,
        dimension.keys,
        update_if=col(dimension.current)
        & (col(hash_column) != source_col(hash_column)),
        update=dimension.ending(instant(at)),
        insert={name: source_col(name) for name in source.columns}
        | dimension.opening(instant(at)),
    )


def build_scd2_history(
    log: DataFrame,
    dimension: DimensionSpec,
    order: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Build a history from a change log, with a version for a key's first row and each change.

    ``order`` starts with the effective time column and must be unique within a key.
    """
    state = struct(*tracked)
    changes = (
        Timeline.of(log, dimension.keys, order)
        .preceding("_state", state)
        .where(~state.eqNullSafe(col("_state")))
    )
    return _assign_validity_intervals(changes, dimension).drop("_state")


def build_hybrid_scd_history(
    log: DataFrame,
    dimension: DimensionSpec,
    order: Sequence[str],
    versioned: Sequence[str],
    overwritten: Sequence[str],
) -> DataFrame:
    """Build a history with ``versioned`` columns as SCD Type 2 and ``overwritten`` as Type 1."""
    keys = dimension.keys
    latest = last_per_key(log, keys, order).select(*keys, *overwritten)
    versions = build_scd2_history(log.drop(*overwritten), dimension, order, versioned)
    return lookup_join(materialize_if_needed(versions), latest, keys)


def classify_changes(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Add the tracked columns' ``row_hash`` and a ``change_kind``: new, changed or unchanged."""
    hashed = rows.withColumn("row_hash", fingerprint(tracked))
    has_key = all_not_null(keys)
    with_previous = Timeline.of(hashed.where(has_key), keys, order).preceding(
        "_before", "row_hash"
    )
    change_kind = (
        when(isnull("_before"), "new")
        .when(col("_before") == col("row_hash"), "unchanged")
        .otherwise("changed")
    )
    all_rows = with_previous.rows().unionByName(
        hashed.where(~has_key), allowMissingColumns=True
    )
    return all_rows.withColumn("change_kind", change_kind).drop("_before")


def get_earliest_times(rows: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Return each key's earliest time as ``_since``, the point from which its history may change."""
    return materialize_if_needed(
        rows.where(all_not_null(keys)).groupBy(*keys).agg(F.min(time).alias("_since"))
    )


def get_affected_versions(
    history: DataFrame, earliest_times: DataFrame, dimension: DimensionSpec
) -> DataFrame:
    """Return the versions that incoming rows at or after their key's ``_since`` time can affect."""
    if not is_small(history):
        # Use a literal bound so predicate pushdown can skip files of versions closed before it.
        (min_micros,) = earliest_times.agg(unix_micros(F.min("_since"))).first()
        ends_in_range = col(dimension.end) >= timestamp_micros(
            lit(min_micros).cast("long")
        )
        history = history.where(col(dimension.current) | ends_in_range)
    return sparse_lookup_join(history, earliest_times, dimension.keys, "inner").where(
        _is_affected(dimension)
    )


def build_history_from_versions(
    versions: DataFrame, dimension: DimensionSpec, order: Sequence[str], batch_id: int
) -> DataFrame:
    """Build a history from ``create_versions`` rows, closing each at its key's next start time."""
    versions = add_missing_columns(versions, _CLOSED_BY_SCHEMA)
    has_key = all_not_null(dimension.keys)
    closed_by = when(~col(dimension.current), coalesce(CLOSED_BY, lit(batch_id)))
    with_intervals = _assign_validity_intervals(
        Timeline.of(versions.where(has_key), dimension.keys, order), dimension
    )
    return with_intervals.withColumn(CLOSED_BY, closed_by).unionByName(
        versions.where(~has_key)
    )


def merge_versions_into_history(
    history: DataFrame,
    versions: DataFrame,
    earliest_times: DataFrame,
    dimension: DimensionSpec,
    order: Sequence[str],
    batch_id: int,
) -> DataFrame:
    """Merge any number of new ``versions`` per key, matching ``build_history_from_versions``.

    Late-arriving versions are inserted in chronological order, so the result does not depend on
    how the input is batched. Existing versions without ``order`` values predate the feed: a
    current one is closed at its key's first incoming version, and the others are left unchanged.
    """
    versions = add_missing_columns(versions, _CLOSED_BY_SCHEMA)
    existing = sparse_lookup_join(
        add_missing_columns(history, versions.schema), earliest_times, dimension.keys
    )
    is_updatable = _is_affected(dimension) & (
        col(dimension.current) | isnotnull(CLOSED_BY)
    )
    needs_rebuild = is_true(is_updatable & all_not_null(order))

    closing_values = {**dimension.ending(col("_since")), CLOSED_BY: lit(batch_id)}
    retained = existing.where(~needs_rebuild).withColumns(
        override_columns_when(closing_values, is_updatable)
    )
    to_rebuild = materialize_if_needed(existing.where(needs_rebuild).drop("_since"))
    combined = to_rebuild.unionByName(versions, allowMissingColumns=True)
    return retained.drop("_since").unionByName(
        build_history_from_versions(combined, dimension, order, batch_id)
    )


def merge_changes_into_history(
    history: DataFrame,
    log: DataFrame,
    earliest_times: DataFrame,
    dimension: DimensionSpec,
    order: Sequence[str],
    tracked: Sequence[str],
    reached: DataFrame | None = None,
) -> DataFrame:
    """Incrementally update a ``build_scd2_history`` result with new and late-arriving log rows.

    A late row can fall between rows that were collapsed into one version, so each key's history is
    rebuilt from its entry in ``earliest_times`` onwards. The version valid just before that point
    represents all earlier log rows. If the ``get_affected_versions`` result for those times is
    already available, pass it as ``reached`` to avoid a join with the history.
    """
    keys = dimension.keys
    existing = sparse_lookup_join(history, earliest_times, keys)
    is_affected = is_true(_is_affected(dimension))
    is_replayed = col(order[0]) >= col("_since")
    reached = existing.where(is_affected) if reached is None else reached
    seed_rows = reached.where(~is_replayed).select(*log.columns)
    needs_shuffle = not is_small(log) and not fits_broadcast(earliest_times)
    if (
        needs_shuffle
        and log.select(*keys).dtypes == earliest_times.select(*keys).dtypes
    ):
        log_tail = lookup_join(
            prefilter_by_time_bound(log, order[0], earliest_times, "_since", keys),
            earliest_times,
            keys,
            "inner",
        )
    else:
        log_tail = sparse_lookup_join(log, earliest_times, keys, "inner")
    log_tail = log_tail.where(is_replayed).drop("_since")
    rebuilt = build_scd2_history(
        materialize_if_needed(seed_rows.unionByName(log_tail)),
        dimension,
        order,
        tracked,
    )
    return existing.where(~is_affected).drop("_since").unionByName(rebuilt)


def replay_log(
    reached: DataFrame,
    fresh: DataFrame,
    earlier: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return the log rows that ``merge_changes_into_history`` needs, pruning the ``earlier`` ones.

    The affected versions (``reached``) represent the earlier rows that opened them. Any other
    earlier row can open a version only if a new row (``fresh``) directly precedes it, so earlier
    rows are read only from each new row within an existing version up to its key's next row. None
    are read for a batch newer than the whole log. A log not much larger than the batch is read whole.
    """
    if not exceeds_prune_ratio(earlier, fresh):
        return fresh.unionByName(earlier)
    time_col = order[0]
    version_rows = reached.select(*fresh.columns)
    combined = union_by_name([version_rows.withColumn("_opens", lit(True)), fresh])
    timeline = (
        Timeline.of(combined, keys, order)
        .following("_next", time_col)
        .max_before("_in", "_opens")
    )
    range_end = coalesce("_next", expr(_END_OF_TIME))
    scan_ranges = (
        timeline.rows().where("_opens IS NULL AND _in").withColumn("_until", range_end)
    )
    # A version's first row may appear twice; the rebuild collapses the duplicate.
    return union_by_name(
        [
            version_rows,
            fresh,
            earlier.where(build_time_predicate(scan_ranges, time_col, "_until")),
        ]
    )


def _is_affected(dimension: DimensionSpec) -> Column:
    since = col("_since")
    return since.isNotNull() & (col(dimension.current) | (col(dimension.end) >= since))


def _assign_validity_intervals(
    timeline: Timeline, dimension: DimensionSpec
) -> DataFrame:
    """Convert each row to a version that is valid from its own timestamp to the next row's."""
    time_col = timeline.order[0]
    interval = {dimension.start: col(time_col), **dimension.ending(col("_until"))}
    return (
        timeline.following("_until", time_col)
        .rows()
        .withColumns(interval)
        .drop("_until")
    )
