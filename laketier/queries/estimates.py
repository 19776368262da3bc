"""Approximate profiles of the recorded tables, each paired with SQL for the exact values."""

from pyspark.sql import DataFrame, SparkSession

from laketier.functions.clock import micros_between
from laketier.operators import sketches
from laketier.plans.daily_rollups import DailyDistinctKeys
from laketier.queries.event_job import EVENT_DATE_SQL
from laketier.queries.recordings import split_by_cutoffs, read_table
from laketier.sources.scratch import scratch_folder
from laketier.sources.table import Batch

_PROFILED_COLUMNS = (
    "id",
    "last_updated",
    "some_dimension_column",
    "some_measure_column",
    "other_measure",
    "customer_id",
    "remark",
)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts per source table and column."""
    changes = read_table(spark, data_dir, "source_changes")
    return sketches.column_profile(changes, "source_table", _PROFILED_COLUMNS)


EXACT_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT source_table, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_values
    FROM source_changes GROUP BY source_table""" for name in _PROFILED_COLUMNS)


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-channel quantiles of the delay from event time to landing time, in seconds."""
    events = read_table(spark, data_dir, "event_files").dropna(
        subset=["event_timestamp"]
    )
    delay_seconds = micros_between("event_timestamp", "landed_at") / 1e6
    lateness = events.select("payload.channel", delay_seconds.alias("seconds"))
    probabilities = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    estimates = sketches.quantiles(lateness, "channel", "seconds", probabilities)
    return estimates.withColumnRenamed("maximum", "max_seconds")


SORTED_LATENESS_SQL = """
SELECT payload.channel,
       list_sort(list((epoch_us(landed_at) - epoch_us(event_timestamp)) / 1e6)) AS seconds
FROM event_files WHERE event_timestamp IS NOT NULL GROUP BY ALL"""


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which ids each account for at least 1% of the event feed."""
    hot_keys = sketches.heavy_hitters(
        read_table(spark, data_dir, "event_files"), "id", share=0.01
    )
    return hot_keys.withColumnRenamed("key_rows", "approx_rows")


HOT_IDS_SQL = """
SELECT id, count(*) AS approx_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM event_files WHERE id IS NOT NULL GROUP BY id QUALIFY 100 * approx_rows >= total_rows"""


def approx_daily_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day distinct ids from sketches updated over three deliveries."""
    rollup = DailyDistinctKeys(
        spark, scratch_folder(spark, "sketches"), "event_timestamp", "id"
    )
    deliveries = split_by_cutoffs(
        read_table(spark, data_dir, "event_files"), "landed_at"
    )
    for batch_id, events in enumerate(deliveries, start=1):
        rollup.add(events, Batch("delivery", batch_id))
    column_mapping = {"on_date": "approx_ids", "in_window": "approx_ids_7d"}
    return rollup.estimates(days=7).withColumnsRenamed(column_mapping)


EXACT_DAILY_IDS_SQL = f"""
WITH events AS (
    SELECT id, {EVENT_DATE_SQL} FROM event_files
    WHERE id IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT event_date, count(*) AS row_count, count(DISTINCT id) AS ids,
       (SELECT count(DISTINCT id) FROM events w
        WHERE w.event_date BETWEEN e.event_date - 6 AND e.event_date) AS ids_7d
FROM events e GROUP BY event_date"""
