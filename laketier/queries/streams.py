"""Streaming queries that update tables from the recorded feeds. Each restarts during the replay."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from laketier.operators.aggregates import count_hourly_events
from laketier.operators.history import get_current_versions
from laketier.operators.skew import hot_keys
from laketier.plans.dimension_load import CUSTOMERS, CUSTOMER_SCHEMA
from laketier.queries.gold import CURRENT_CUSTOMERS_SQL
from laketier.queries.recordings import (
    CUTOFFS,
    MID_MONTH,
    deliver,
    new_table,
    read_table,
)
from laketier.sources.scratch import scratch_folder
from laketier.streaming import handlers
from laketier.streaming.dedup import deduplicate_within_watermark
from laketier.streaming.feed import Feed, Handler
from laketier.streaming.landing import parquet_rows


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into an SCD Type 1 customer table; late records never overwrite newer ones."""
    customers = new_table(spark, "customers")
    handler = handlers.upsert_latest_handler(
        customers, ["customer_id"], ["load_date", "landed_at", "row_id"]
    )
    _stream_month(read_table(spark, data_dir, "customer_files"), handler)
    return customers.read().select(*CUSTOMER_SCHEMA.names, "row_id", "arrivals")


LATEST_CUSTOMER_RECORDS_SQL = """
SELECT customer_id, name, email, address, status, load_date, row_id,
       count(*) OVER (PARTITION BY customer_id) AS arrivals
FROM customer_files WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY load_date DESC NULLS LAST, landed_at DESC, row_id DESC) = 1"""


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep running counts of total and late (over 24 hours) events per event hour and channel."""

    def count_events(events: DataFrame) -> DataFrame:
        group_cols = ["channel"]
        late_threshold = timedelta(hours=24)
        return count_hourly_events(
            events, "event_timestamp", "landed_at", group_cols, late_threshold
        )

    counts = new_table(spark, "counts")
    handler = handlers.running_totals_handler(
        counts, ["hour_start", "channel"], count_events
    )
    required_columns = "event_timestamp", "landed_at", "payload.channel"
    _stream_month(read_table(spark, data_dir, "event_files"), handler, required_columns)
    return counts.read()


HOURLY_ARRIVALS_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_timestamp))) AS hour_start,
       payload.channel, count(*) AS total_events,
       count(*) FILTER (landed_at > event_timestamp + INTERVAL 24 HOURS) AS late_events
FROM event_files WHERE event_timestamp IS NOT NULL GROUP BY ALL"""


def stream_enrich_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed event with its customer's current version from the dimension table."""
    customers = get_current_versions(
        read_table(spark, data_dir, "customer_history"), CUSTOMERS
    )
    customer_lookup = customers.selectExpr(
        "customer_id AS id", "surrogate_key", "name AS customer_name", "status"
    )
    enriched = new_table(spark, "enriched")
    handler = handlers.enrichment_handler(enriched, customer_lookup, ["id"])
    _stream_month(read_table(spark, data_dir, "event_files"), handler)
    return enriched.read().select(
        "row_id", "id", "event_timestamp", "surrogate_key", "customer_name", "status"
    )


ENRICHED_EVENTS_SQL = f"""{CURRENT_CUSTOMERS_SQL}
SELECT row_id, id, event_timestamp, surrogate_key, c.name AS customer_name, status
FROM event_files LEFT JOIN current_customers c ON id = customer_id"""


def stream_dedup_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events with a 72-hour watermark; events behind the watermark may be dropped."""
    events = read_table(spark, data_dir, "event_files")
    root = scratch_folder(spark, "stream")
    silver = new_table(spark, "silver")
    stream = parquet_rows(
        spark, f"{root}/landing", events.drop("file_name").schema
    ).stream
    key_col = "primary_key"
    time_col = "event_timestamp"
    has_hot_keys = bool(hot_keys(events.dropna(subset=time_col), [key_col, time_col]))
    deduplicated = deduplicate_within_watermark(
        stream, [key_col], time_col, timedelta(hours=72), has_hot_keys
    )
    for _ in deliver(events, f"{root}/landing", CUTOFFS):
        Feed(deduplicated).drain(silver.append, f"{root}/checkpoint")
    return silver.read().select("primary_key", "event_timestamp", "row_id", "id")


ON_TIME_EVENTS_SQL = """
SELECT DISTINCT primary_key, event_timestamp FROM event_files
QUALIFY event_timestamp > max(event_timestamp) OVER (ORDER BY landed_at) - INTERVAL 72 HOURS"""


def _stream_month(
    records: DataFrame, handler: Handler, columns: Sequence[str] = ("*",)
) -> None:
    """Replay the recorded month as a stream through ``handler``, restarting mid-month.

    Columns are pruned on the stream because a handler's projection is not pushed down to the scan.
    """
    spark = records.sparkSession
    root = scratch_folder(spark, "stream")
    source_feed = parquet_rows(
        spark, f"{root}/landing", records.drop("file_name").schema
    )
    feed = Feed(source_feed.stream.select(*columns))
    for _ in deliver(records, f"{root}/landing", MID_MONTH):
        feed.drain(handler, f"{root}/checkpoint")
