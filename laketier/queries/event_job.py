"""Queries that run the event job and its tasks on a recorded feed of event files."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from laketier.functions.clock import instant, utc_midnight, period_number, utc_date
from laketier.operators.aggregates import count_daily_events
from laketier.operators.dedup import first_per_key
from laketier.operators.skew import join_on, lookup_join
from laketier.plans.event_job import EventJob, current_counts
from laketier.plans.maintenance import maintain
from laketier.queries.recordings import (
    CUTOFFS,
    DELIVERY_SQL,
    MID_MONTH,
    deliver,
    landed_file_name,
    split_by_cutoffs,
    read_table,
    create_table_from,
    write_named_parquet,
    write_unnamed_parquet,
)
from laketier.sources.scratch import materialize, scratch_folder
from laketier.streaming.landing import ARRIVAL_ORDER

EVENT_DATE_SQL = "timezone('UTC', event_timestamp)::DATE AS event_date"
ARRIVAL_RANK_SQL = """
    row_number() OVER (PARTITION BY primary_key, event_timestamp ORDER BY landed_at, row_id)"""


def event_ingest_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest two deliveries, restarting in between, and return bronze rows with source files."""
    job, events = _job_and_events(spark, data_dir)
    for _ in deliver(events, job.landing, MID_MONTH, write_named_parquet):
        job.ingest()
    return job.bronze.read().select(
        "row_id",
        "primary_key",
        "event_timestamp",
        "id",
        "name",
        "hash",
        "payload.channel",
        "payload.note",
        landed_file_name("source_file").alias("source_file"),
    )


BRONZE_EVENTS_SQL = """
SELECT row_id, primary_key, event_timestamp, id, name, hash, payload.channel, payload.note,
       file_name AS source_file
FROM event_files"""


def event_dedup_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three deliveries from bronze into silver, keeping each event's first arrival."""
    job, events = _job_and_events(spark, data_dir)
    for delivery in split_by_cutoffs(_as_bronze(events), "landed_at"):
        job.bronze.append(delivery)
        job.deduplicate()
    return _silver_events(job)


def follower_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover silver after bronze compacts and expires the second delivery before it is consumed.

    Silver resynchronizes from a bronze snapshot, then processes the third delivery incrementally.
    The result matches `event_dedup_to_silver`.
    """
    job, events = _job_and_events(spark, data_dir)
    first, missed, last = split_by_cutoffs(_as_bronze(events), "landed_at")
    job.bronze.append(first)
    job.deduplicate()
    job.bronze.append(missed)
    maintain(job.bronze, retention=timedelta())
    job.resynchronize()
    job.bronze.append(last)
    job.deduplicate()
    return _silver_events(job)


SILVER_EVENTS_SQL = f"""
SELECT primary_key, event_timestamp, {DELIVERY_SQL} AS delivery, row_id, id, name, hash
FROM event_files QUALIFY {ARRIVAL_RANK_SQL} = 1"""


def event_history_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each id's hash history over three merges, ordering late arrivals by event time."""
    job, events = _job_and_events(spark, data_dir)
    bronze = _as_bronze(events).drop("payload")
    silver = materialize(first_per_key(bronze, job.spec.identity, ARRIVAL_ORDER))
    for delivery in split_by_cutoffs(silver, "landed_at"):
        job.silver.append(delivery)
        job.update_history()
    validity_columns = ("start_date", "end_date", "is_current")
    return job.history.read().select("row_id", "id", "name", "hash", *validity_columns)


EVENT_HISTORY_SQL = f"""
WITH silver AS (FROM event_files QUALIFY {ARRIVAL_RANK_SQL} = 1),
openers AS (
    FROM silver WHERE id IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY id ORDER BY event_timestamp, row_id)
    QUALIFY row_number() OVER w = 1 OR hash IS DISTINCT FROM lag(hash) OVER w)
SELECT row_id, id, name, hash, event_timestamp AS start_date,
       lead(event_timestamp) OVER (PARTITION BY id ORDER BY event_timestamp, row_id) AS end_date,
       end_date IS NULL AS is_current
FROM openers"""


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored history's current rows per event date and publish the summary."""
    return create_table_from(
        current_counts(read_table(spark, data_dir, "hash_history")), "summary"
    ).read()


STORED_CURRENT_COUNTS_SQL = f"""
SELECT {EVENT_DATE_SQL}, count(*) AS total_events FROM hash_history WHERE is_current GROUP BY ALL"""


def daily_event_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four tasks on each of three deliveries and return the daily summary."""
    job, events = _job_and_events(spark, data_dir)
    for _ in deliver(events, job.landing):
        job.run()
    return job.summary.read()


CURRENT_VERSION_COUNTS_SQL = f"""
SELECT timezone('UTC', start_date)::DATE AS event_date, count(*) AS total_events
FROM ({EVENT_HISTORY_SQL}) WHERE is_current GROUP BY ALL"""


def stream_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land files while both streams run, then count bronze and silver rows per event date."""
    job, events = _job_and_events(spark, data_dir)
    deliveries = deliver(events, job.landing, MID_MONTH)
    next(deliveries)
    with job.live() as process_available:
        next(deliveries)
        process_available()
    bronze_counts, silver_counts = (
        count_daily_events(table.read(), job.spec.time).withColumnRenamed(
            "total_events", name
        )
        for name, table in (("bronze_rows", job.bronze), ("silver_rows", job.silver))
    )
    return join_on(
        bronze_counts, silver_counts, ["event_date"], "left", nulls_match=True
    )


LAYER_COUNTS_SQL = f"""
SELECT {EVENT_DATE_SQL}, count(*) AS bronze_rows,
       count(DISTINCT (primary_key, event_timestamp)) AS silver_rows
FROM event_files GROUP BY ALL"""


def bad_delivery_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back two days of files and return the removed silver rows with any replacements."""
    job, events = _job_and_events(spark, data_dir)
    event_keys = job.spec.identity
    job.bronze.append(_as_bronze(events))
    job.deduplicate()

    is_bad = is_bad_delivery()
    removed = (
        job.silver.read()
        .where(is_bad)
        .selectExpr("row_id AS withdrawn_row_id", *event_keys)
    )
    job.withdraw(is_bad)
    remaining = job.silver.read().selectExpr(
        *event_keys, "row_id AS replacement_row_id", "source_file AS replacement_file"
    )
    return join_on(removed, remaining, event_keys, "left", nulls_match=True)


WITHDRAWN_EVENTS_SQL = f"""
WITH bronze AS (
    SELECT *, timezone('UTC', landed_at)::DATE IN ('2024-01-17', '2024-01-18') AS is_bad
    FROM event_files),
before AS (FROM bronze QUALIFY {ARRIVAL_RANK_SQL} = 1),
after AS (FROM bronze WHERE NOT is_bad QUALIFY {ARRIVAL_RANK_SQL} = 1)
SELECT b.row_id AS withdrawn_row_id, b.primary_key, b.event_timestamp,
       a.row_id AS replacement_row_id, a.file_name AS replacement_file
FROM before b LEFT JOIN after a
  ON a.primary_key IS NOT DISTINCT FROM b.primary_key
 AND a.event_timestamp IS NOT DISTINCT FROM b.event_timestamp
WHERE b.is_bad"""


def event_history_after_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back two days of files and return the history joined to the published daily counts.

    The job runs again after the rollback and must not reingest those files.
    """
    job, events = _job_and_events(spark, data_dir)
    write_unnamed_parquet(events, job.landing)
    job.run()
    job.withdraw(is_bad_delivery())
    job.run()
    versions = job.history.read().withColumn("event_date", utc_date("start_date"))
    enriched = lookup_join(versions, job.summary.read(), ["event_date"]).fillna(
        0, "total_events"
    )
    validity_columns = ("start_date", "end_date", "is_current")
    return enriched.select(
        "row_id", "id", "name", "hash", *validity_columns, "total_events"
    )


HISTORY_WITHOUT_BAD_DELIVERIES_SQL = f"""
WITH good AS (
    FROM event_files WHERE timezone('UTC', landed_at)::DATE NOT IN ('2024-01-17', '2024-01-18'))
SELECT *, count(*) FILTER (is_current) OVER (PARTITION BY timezone('UTC', start_date)::DATE)
              AS total_events
FROM (WITH event_files AS (FROM good) FROM ({EVENT_HISTORY_SQL}))"""


def is_bad_delivery() -> Column:
    """Return a predicate matching rows that landed on the two days to roll back."""
    landed = col("landed_at")
    return (landed >= instant(utc_midnight(2024, 1, 17))) & (
        landed < instant(utc_midnight(2024, 1, 19))
    )


def _job_and_events(spark: SparkSession, data_dir: str) -> tuple[EventJob, DataFrame]:
    root = scratch_folder(spark, "events")
    return EventJob(spark, f"{root}/landing", root), read_table(
        spark, data_dir, "event_files"
    )


def _as_bronze(events: DataFrame) -> DataFrame:
    return events.withColumnRenamed("file_name", "source_file")


def _silver_events(job: EventJob) -> DataFrame:
    delivery_no = period_number("landed_at", CUTOFFS).alias("delivery")
    return job.silver.read().select(
        *job.spec.identity, delivery_no, "row_id", "id", "name", "hash"
    )
