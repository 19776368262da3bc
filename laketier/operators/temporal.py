"""Point-in-time queries on a history that avoid joining each fact to every version of its key."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    date_from_unix_date,
    explode,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from laketier.functions.clock import EPOCH, instant, utc_day_number
from laketier.functions.columns import all_not_null
from laketier.operators.dedup import last_per_key
from laketier.operators.history import DimensionSpec
from laketier.operators.skew import lookup_join
from laketier.operators.timeline import Timeline
from laketier.sources.scratch import materialize_if_needed

# Timestamps are encoded as non-negative microsecond ticks. Open-ended intervals end at _MAX_TICK.
_EPOCH_TICK_OFFSET = 2**60
_MAX_TICK = 2**61 - 1
_DAYS_PER_MASK = 62


def snapshots(
    history_df: DataFrame, dimension: DimensionSpec, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return a snapshot per timestamp (``as_of``), with each key's latest version valid then."""
    valid_versions_df = (
        history_df.where(all_not_null(dimension.keys))
        .withColumn("as_of", explode(array(*map(instant, timestamps))))
        .where(dimension.covers(col("as_of")))
    )
    return last_per_key(valid_versions_df, ["as_of", *dimension.keys], dimension.order)


def as_of_join(
    facts_df: DataFrame,
    records_df: DataFrame,
    keys: Sequence[str],
    fact_order: Sequence[str],
    record_order: Sequence[str],
    into: str,
) -> DataFrame:
    """Join each fact to its key's latest record at or before the fact's time, as struct ``into``.

    Both orderings start with the time column; the remaining columns break ties. Facts and records
    are sorted into one timeline, and the records are forward-filled.
    """
    can_match = all_not_null([*keys, fact_order[0]])
    fact_entries_df = facts_df.where(can_match).select(
        *keys,
        col(fact_order[0]).alias("_time"),
        # Null for records, so they sort first; for facts it lets a skewed timestamp be split.
        xxhash64(*fact_order).alias("_fact_rank"),
        struct("*").alias("_fact"),
    )
    record_entries_df = records_df.where(all_not_null([*keys, record_order[0]])).select(
        *keys,
        col(record_order[0]).alias("_time"),
        struct(*record_order).alias("_record_rank"),
        struct("*").alias("_record"),
    )
    entries_df = fact_entries_df.unionByName(
        record_entries_df, allowMissingColumns=True
    )
    matched_df = (
        Timeline.of(entries_df, keys, ["_time", "_fact_rank", "_record_rank"])
        .last_before(into, "_record")
        .where(isnotnull("_fact_rank"))
        .rows()
        .select("_fact.*", into)
    )
    return matched_df.unionByName(facts_df.where(~can_match), allowMissingColumns=True)


def lookup_version_as_of(
    facts_df: DataFrame, history_df: DataFrame, dimension: DimensionSpec, time_col: str
) -> DataFrame:
    """Add the version key valid at each fact's ``time_col``, and ``is_known_key``.

    Validity intervals may overlap and nest; the latest valid version is selected. An as-of join
    would miss an older open-ended version followed by a newer, expired one, so the history is
    indexed as an interval tree. Each interval spans two adjacent cells of a binary grid, at the
    level of the highest bit where its start and end differ: it covers a suffix of the even cell and
    a prefix of the odd one. Within a cell, containment therefore depends on one endpoint only, and
    a running maximum finds the latest version. Each fact probes one cell per level used by its key,
    at most 61 regardless of the number of versions.
    """
    keys = list(dimension.keys)
    last_tick = coalesce(_to_tick(dimension.end) - 1, lit(_MAX_TICK))
    intervals_df = history_df.where(all_not_null(keys)).select(
        *keys,
        _to_tick(dimension.start).alias("first"),
        last_tick.alias("last"),
        struct(*dimension.order).alias("version"),
    )
    intervals_df = intervals_df.withColumn(
        "level", expr("IF(first <= last, length(bin(first ^ last)) - 1, NULL)")
    )
    levels_df = intervals_df.groupBy(*keys).agg(collect_set("level").alias("levels"))

    facts_with_tick_df = facts_df.withColumn("_tick", _to_tick(time_col))
    distinct_ticks_df = (
        facts_with_tick_df.where(all_not_null([*keys, time_col]))
        .select(*keys, "_tick")
        .distinct()
    )
    probes_df = lookup_join(distinct_ticks_df, levels_df, keys, "inner").select(
        *keys, "_tick", explode_outer("levels").alias("level")
    )
    endpoints_df = intervals_df.where(isnotnull("level")).select(
        *keys, explode(array("first", "last")).alias("_tick"), "level", "version"
    )
    entries_df = probes_df.unionByName(
        endpoints_df, allowMissingColumns=True
    ).selectExpr(
        "*",
        "shiftright(_tick, level) AS cell",
        "IF(getbit(_tick, level) = 0, _tick, -_tick) AS inwards",
        "version IS NULL AS is_probe",
    )
    # Also order by version, so that many intervals sharing an endpoint can be split across tasks.
    latest_versions_df = (
        Timeline.of(
            materialize_if_needed(entries_df),
            [*keys, "level", "cell"],
            ["inwards", "is_probe", "version"],
        )
        .max_before("winner", "version")
        .where(col("is_probe"))
        .rows()
        .groupBy(*keys, "_tick")
        .agg(F.max("winner")[dimension.version_key].alias(dimension.version_key))
        .withColumn("is_known_key", lit(True))
    )
    return (
        lookup_join(facts_with_tick_df, latest_versions_df, [*keys, "_tick"])
        .drop("_tick")
        .fillna({"is_known_key": False})
    )


def daily_key_counts(
    history_df: DataFrame,
    dimension: DimensionSpec,
    group_col: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Count the keys valid at 00:00 UTC as ``key_count``, per ``snapshot_date`` and ``group_col``.

    Intervals are not exploded into days. Each is encoded as one bitmask per two-month block; a
    bitwise OR deduplicates overlapping versions of a key, and only distinct masks are unpacked.
    """
    first_day, last_day = ((day - EPOCH.date()).days for day in (start_date, end_date))
    block_size = _DAYS_PER_MASK
    intervals_df = history_df.where(all_not_null(dimension.keys)).select(
        *dimension.keys,
        group_col,
        (greatest(_next_midnight(dimension.start), lit(first_day)) - first_day).alias(
            "begin"
        ),
        (least(_next_midnight(dimension.end), lit(last_day + 1)) - first_day).alias(
            "stop"
        ),
    )
    blocks_df = intervals_df.where("begin < stop").withColumn(
        "block",
        expr(
            f"explode(sequence(begin - begin % {block_size}, stop - 1, {block_size}))"
        ),
    )
    mask_sql = f"shiftleft(1L, least(stop - block, {block_size})) - shiftleft(1L, greatest(begin - block, 0))"
    masks_df = blocks_df.groupBy(*dimension.keys, group_col, "block").agg(
        expr(f"bit_or({mask_sql}) AS mask")
    )
    day = date_from_unix_date(col("block") + col("bit") + first_day)
    return (
        masks_df.groupBy(group_col, "block", "mask")
        .count()
        .withColumn("bit", expr(f"explode(sequence(0, {block_size - 1}))"))
        .where("getbit(mask, bit) = 1")
        .groupBy(day.alias("snapshot_date"), group_col)
        .agg(F.sum("count").alias("key_count"))
    )


def _to_tick(time_col: str) -> Column:
    return unix_micros(time_col) + _EPOCH_TICK_OFFSET


def _next_midnight(time_col: str) -> Column:
    """Return the epoch day of the first UTC midnight at or after a timestamp."""
    return utc_day_number(timestamp_micros(unix_micros(time_col) - 1)) + 1
