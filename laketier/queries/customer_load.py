"""Streaming ingestion of recorded customer files into an SCD Type 2 dimension."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from laketier.plans.dimension_load import CUSTOMER_SCHEMA, DimensionLoad, load_dimension
from laketier.queries.database_load import SimulatedFailure
from laketier.queries.recordings import (
    MID_MONTH,
    TextRecording,
    deliver,
    read_table,
    write_unnamed_parquet,
)
from laketier.queries.text_feeds import CSV_CUSTOMERS_SQL, JSON_CUSTOMERS_SQL
from laketier.sources.scratch import scratch_folder
from laketier.sources.table import Batch
from laketier.streaming.ingest import CsvRecordBatch, IngestSource, JsonRecordBatch

# Recorded Parquet files already include row IDs and landing timestamps.
_RECORDED_SCHEMA = StructType(
    [StructField("row_id", LongType()), StructField("landed_at", TimestampType())]
    + CUSTOMER_SCHEMA.fields
)
RECORDED_ORDER = ("landed_at", "row_id")
_VALIDITY_COLUMNS = ("effective_date", "expiry_date", "is_current")

_CUSTOMER_SQL = ", ".join(CUSTOMER_SCHEMA.names)
_INTERVAL_SQL = """
    landed_at AS effective_date,
    IF(customer_id IS NULL, NULL, lead(landed_at) OVER arrivals) AS expiry_date,
    expiry_date IS NULL AS is_current"""


def customer_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension from the Parquet feed, one version per row, with a mid-month restart."""
    root = scratch_folder(spark, "customers")
    landing_dir = f"{root}/landing"
    for _ in deliver(
        read_table(spark, data_dir, "customer_files"), landing_dir, MID_MONTH
    ):
        history = load_dimension(
            spark,
            landing_dir,
            root,
            schema=_RECORDED_SCHEMA,
            arrival_order=RECORDED_ORDER,
        )
    columns = (
        "row_id",
        *CUSTOMER_SCHEMA.names,
        "surrogate_key",
        *_VALIDITY_COLUMNS,
        "batch_id",
    )
    return history.read().select(*columns)


VERSION_PER_ARRIVAL_SQL = f"""
SELECT row_id, {_CUSTOMER_SQL}, {_INTERVAL_SQL}
FROM customer_files WINDOW arrivals AS (PARTITION BY customer_id ORDER BY landed_at, row_id)"""


def customer_history_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the existing dimension, simulating a crash that replays a batch."""
    root = scratch_folder(spark, "customers")
    load = DimensionLoad(spark, root, arrival_order=RECORDED_ORDER)
    load.history.replace(read_table(spark, data_dir, "customer_history"))
    source = parquet_intake(spark, f"{root}/landing")

    def fail_before_checkpoint(batch: Batch) -> None:
        raise SimulatedFailure(
            f"stopped before the progress of batch {batch.number} was saved"
        )

    customers_df = read_table(spark, data_dir, "customer_files")
    for delivery_no in deliver(customers_df, f"{root}/landing", MID_MONTH):
        if delivery_no == 1:
            with suppress(SimulatedFailure):
                load.run(source, after_merge=fail_before_checkpoint)
    load.run(source)
    return load.history.read().selectExpr(
        "IF(row_id IS NULL, surrogate_key, NULL) AS stored_key",
        "row_id",
        "customer_id",
        "status",
        *_VALIDITY_COLUMNS,
    )


CONTINUED_HISTORY_SQL = f"""
WITH firsts AS (SELECT customer_id, min(landed_at) AS arrived FROM customer_files GROUP BY ALL)
SELECT surrogate_key AS stored_key, NULL::BIGINT AS row_id, customer_id, status, effective_date,
       IF(h.is_current AND arrived IS NOT NULL, arrived, h.expiry_date) AS expiry_date,
       h.is_current AND arrived IS NULL AS is_current
FROM customer_history h LEFT JOIN firsts USING (customer_id)
UNION ALL
SELECT NULL, row_id, customer_id, status, effective_date, expiry_date, is_current
FROM ({VERSION_PER_ARRIVAL_SQL})"""


def customer_history_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension from JSON with schema drift, flagging versions that have rescued data."""
    root = scratch_folder(spark, "customers")
    lines_df = read_table(spark, data_dir, "customer_json")
    load = DimensionLoad(spark, root, arrival_order=RECORDED_ORDER)
    recording = TextRecording(lines_df, f"{root}/landing", MID_MONTH)
    for _ in recording.deliveries():
        load.run(IngestSource(recording.feed(), JsonRecordBatch, CUSTOMER_SCHEMA))
    return load.history.read().selectExpr(
        "row_id AS line_id",
        *CUSTOMER_SCHEMA.names,
        "rescued_data IS NOT NULL AS has_rescued",
        *_VALIDITY_COLUMNS,
    )


VERSION_PER_JSON_LINE_SQL = f"""{JSON_CUSTOMERS_SQL}
SELECT line_id, {_CUSTOMER_SQL}, len(rescued) > 0 AS has_rescued, {_INTERVAL_SQL}
FROM customers WINDOW arrivals AS (PARTITION BY customer_id ORDER BY landed_at, line_id)"""


def customer_history_all_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one dimension by streaming Parquet, CSV and JSON files in sequence.

    A customer's versions are ordered by landing time regardless of ``feed``, so later streams
    insert their rows between existing versions.
    """
    root = scratch_folder(spark, "customers")
    load = DimensionLoad(spark, root, arrival_order=("landed_at", "feed", "row_id"))
    write_unnamed_parquet(
        read_table(spark, data_dir, "customer_files"), f"{root}/landing/parquet"
    )
    load.run(parquet_intake(spark, f"{root}/landing/parquet"), "parquet")
    for feed, batch_cls in (("csv", CsvRecordBatch), ("json", JsonRecordBatch)):
        lines_df = read_table(spark, data_dir, f"customer_{feed}")
        recording = TextRecording(lines_df, f"{root}/landing/{feed}")
        for _ in recording.deliveries():
            load.run(IngestSource(recording.feed(), batch_cls, CUSTOMER_SCHEMA), feed)
    columns = (
        "feed",
        "row_id",
        *CUSTOMER_SCHEMA.names,
        "rescued_data",
        "surrogate_key",
    )
    return load.history.read().select(*columns, *_VALIDITY_COLUMNS)


VERSION_PER_RECORD_ALL_FEEDS_SQL = f"""
WITH records AS (
    SELECT 'parquet' AS feed, row_id, landed_at, {_CUSTOMER_SQL} FROM customer_files
    UNION ALL
    ({CSV_CUSTOMERS_SQL} SELECT 'csv', line_id, landed_at, {_CUSTOMER_SQL} FROM customers)
    UNION ALL
    ({JSON_CUSTOMERS_SQL} SELECT 'json', line_id, landed_at, {_CUSTOMER_SQL} FROM customers))
SELECT feed, row_id, {_CUSTOMER_SQL}, {_INTERVAL_SQL}
FROM records WINDOW arrivals AS (PARTITION BY customer_id ORDER BY landed_at, feed, row_id)"""


def parquet_intake(spark: SparkSession, landing_dir: str) -> IngestSource:
    """Return an ingest source for customer Parquet files with recorded row IDs and timestamps."""
    return IngestSource.from_folder(spark, landing_dir, "parquet", _RECORDED_SCHEMA)
