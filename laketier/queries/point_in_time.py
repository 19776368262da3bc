"""Point-in-time queries over customer history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from laketier.functions.clock import utc_midnight
from laketier.operators import temporal
from laketier.plans.dimension_load import CUSTOMERS
from laketier.queries.dimensions import CUSTOMER_ATTRIBUTES
from laketier.queries.recordings import read_table

_QUARTER_STARTS = (
    utc_midnight(2023, 4, 1),
    utc_midnight(2023, 7, 1),
    utc_midnight(2023, 10, 1),
    utc_midnight(2024, 1, 1),
)
_VALID_AT_SQL = "effective_date <= {0} AND coalesce(expiry_date, 'infinity') > {0}"


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of the customer dimension as of the start of each of four quarters."""
    versions = read_table(spark, data_dir, "customer_history")
    snapshots = temporal.snapshots(versions, CUSTOMERS, _QUARTER_STARTS)
    return snapshots.select(
        "as_of", "customer_id", "surrogate_key", *CUSTOMER_ATTRIBUTES
    )


QUARTERLY_SNAPSHOTS_SQL = f"""
WITH dated AS (
    SELECT *, unnest({[str(start) for start in _QUARTER_STARTS]}::TIMESTAMPTZ[]) AS as_of
    FROM customer_history WHERE customer_id IS NOT NULL)
SELECT as_of, customer_id, surrogate_key, name, email, address, status
FROM dated WHERE {_VALID_AT_SQL.format("as_of")}
QUALIFY row_number() OVER (
    PARTITION BY as_of, customer_id ORDER BY effective_date DESC, surrogate_key DESC) = 1"""


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to the customer record that was effective at the event time."""
    events = read_table(spark, data_dir, "event_files").select(
        "row_id", "id", "event_timestamp"
    )
    customers = read_table(spark, data_dir, "customer_files").selectExpr(
        "customer_id AS id", "load_date", "landed_at", "row_id", "status"
    )
    joined = temporal.as_of_join(
        events,
        customers,
        keys=["id"],
        fact_order=["event_timestamp", "row_id"],
        record_order=["load_date", "landed_at", "row_id"],
        into="record",
    )
    return joined.selectExpr(
        *events.columns,
        "record.row_id AS customer_row_id",
        "record.load_date",
        "record.status",
    )


AS_OF_RECORDS_SQL = """
WITH records AS (
    FROM customer_files QUALIFY row_number() OVER (
        PARTITION BY customer_id, load_date ORDER BY landed_at DESC, row_id DESC) = 1)
SELECT e.row_id, id, event_timestamp, r.row_id AS customer_row_id, load_date, status
FROM event_files e ASOF LEFT JOIN records r ON id = customer_id AND event_timestamp >= load_date"""


def surrogate_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each silver record's customer surrogate key as of its ``last_updated`` time."""
    records = read_table(spark, data_dir, "silver_records").select(
        "source_table", "id", "last_updated", "customer_id"
    )
    versions = read_table(spark, data_dir, "customer_history")
    outcome = (
        when(isnotnull("surrogate_key"), "matched")
        .when(col("is_known_key"), "no_version")
        .otherwise("unknown_customer")
    )
    joined = temporal.lookup_version_as_of(records, versions, CUSTOMERS, "last_updated")
    return joined.select(*records.columns, "surrogate_key", outcome.alias("outcome"))


AS_OF_VERSION_KEYS_SQL = f"""
WITH keyed AS (
    SELECT source_table, id, last_updated, customer_id,
           (SELECT last(surrogate_key ORDER BY effective_date, surrogate_key)
            FROM customer_history h
            WHERE h.customer_id = s.customer_id AND {_VALID_AT_SQL.format("last_updated")})
               AS surrogate_key
    FROM silver_records s)
SELECT *, CASE WHEN surrogate_key IS NOT NULL THEN 'matched'
               WHEN customer_id IN (SELECT customer_id FROM customer_history) THEN 'no_version'
               ELSE 'unknown_customer' END AS outcome
FROM keyed"""


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by status at the start of each day over one year."""
    versions = read_table(spark, data_dir, "customer_history")
    start_date = date(2023, 1, 1)
    end_date = date(2024, 1, 1)
    counts = temporal.daily_key_counts(
        versions, CUSTOMERS, "status", start_date, end_date
    )
    return counts.withColumnRenamed("key_count", "customers")


CUSTOMERS_PER_DAY_AND_STATUS_SQL = f"""
WITH days AS (SELECT DATE '2023-01-01' + range::INT AS snapshot_date FROM range(366))
SELECT snapshot_date, status, count(DISTINCT customer_id) AS customers
FROM days JOIN customer_history ON {_VALID_AT_SQL.format("timezone('UTC', snapshot_date::TIMESTAMP)")}
WHERE customer_id IS NOT NULL GROUP BY ALL"""
