"""SCD Type 2 batch merges of the recorded feeds into the stored dimension tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from laketier.functions.clock import instant
from laketier.operators import history
from laketier.operators.dedup import last_per_key, deduplicate_changes
from laketier.operators.history import DimensionSpec
from laketier.plans.dimension_load import CUSTOMERS, CUSTOMER_SCHEMA
from laketier.plans.event_job import EventSpec
from laketier.plans.history_table import HistoryTable
from laketier.queries.recordings import (
    DELIVERY_SQL,
    FIRST_CUTOFF_SQL,
    MONTH_END,
    MONTH_END_SQL,
    RUN_TIMES,
    SECOND_CUTOFF_SQL,
    split_by_cutoffs,
    read_table,
    create_table_from,
)
from laketier.sources.scratch import scratch_folder
from laketier.sources.table import Batch

CUSTOMER_ATTRIBUTES = ("name", "email", "address", "status")
# The last batch loaded into the stored customer dimension is 364.
_NEXT_BATCH = 365
_ARRIVAL_ORDER = ("landed_at", "row_id")
_EVENT_ORDER = ("event_timestamp", "row_id")
_HASH_HISTORY = EventSpec().dimension
_MERGED_CUSTOMER = (
    "IF(row_id IS NULL, surrogate_key, NULL) AS stored_key",
    "row_id",
    "customer_id",
    "status",
    "effective_date",
    "expiry_date",
    "is_current",
    "batch_id",
)

_LATEST_EVENTS_SQL = """
WITH newest AS (
    SELECT id, name, hash, event_timestamp FROM event_files
    QUALIFY id IS NULL OR row_number() OVER (
        PARTITION BY id ORDER BY event_timestamp DESC NULLS LAST, row_id DESC) = 1)"""


def scd2_every_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge one batch into the dimension, inserting a version for every incoming customer."""
    table = _stored_history(spark, data_dir, "customer_history", CUSTOMERS)
    updates = read_table(spark, data_dir, "customer_files")
    versions = _customer_batch(updates, _NEXT_BATCH, MONTH_END)
    table.version_every_arrival(versions, Batch("daily", _NEXT_BATCH))
    return table.read().selectExpr(*_MERGED_CUSTOMER, "surrogate_key")


VERSIONED_CUSTOMERS_SQL = f"""
WITH newest AS (
    FROM customer_files QUALIFY customer_id IS NULL OR row_number() OVER (
        PARTITION BY customer_id ORDER BY landed_at DESC, row_id DESC) = 1)
SELECT surrogate_key AS stored_key, NULL::BIGINT AS row_id, customer_id, h.status, effective_date,
       IF(h.is_current AND n.row_id IS NOT NULL, {MONTH_END_SQL}, h.expiry_date) AS expiry_date,
       h.is_current AND n.row_id IS NULL AS is_current, batch_id
FROM customer_history h LEFT JOIN newest n USING (customer_id)
UNION ALL
SELECT NULL, row_id, customer_id, status, {MONTH_END_SQL}, NULL, true, 365 FROM newest"""


def merge_expire_on_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three batches, expiring matched current rows and inserting only unmatched customers."""
    table = _stored_history(spark, data_dir, "customer_history", CUSTOMERS)
    batches = split_by_cutoffs(
        read_table(spark, data_dir, "customer_files"), "landed_at"
    )
    for batch_id, (updates, run_time) in enumerate(
        zip(batches, RUN_TIMES), start=_NEXT_BATCH
    ):
        versions = _customer_batch(updates, batch_id, run_time)
        table.expire_on_match(versions, Batch("daily", batch_id))
    return table.read().selectExpr(*_MERGED_CUSTOMER)


ALTERNATING_VERSIONS_SQL = f"""
WITH batches AS (SELECT *, {DELIVERY_SQL} AS n FROM customer_files),
newest AS (
    SELECT *, 364 + n::BIGINT AS batch,
           [{FIRST_CUTOFF_SQL}, {SECOND_CUTOFF_SQL}, {MONTH_END_SQL}][n] AS clock
    FROM batches QUALIFY customer_id IS NULL OR row_number() OVER (
        PARTITION BY customer_id, n ORDER BY landed_at DESC, row_id DESC) = 1),
arrivals AS (
    SELECT *, row_number() OVER w AS turn, lead(clock) OVER w AS next_clock,
           lead(batch) OVER w AS next_batch,
           EXISTS (FROM customer_history h WHERE h.customer_id = a.customer_id AND is_current)
               AS was_current
    FROM newest a
    WINDOW w AS (PARTITION BY customer_id, IF(customer_id IS NULL, row_id, 0) ORDER BY n))
SELECT surrogate_key AS stored_key, NULL::BIGINT AS row_id, h.customer_id, h.status,
       effective_date, coalesce(clock, h.expiry_date) AS expiry_date,
       h.is_current AND clock IS NULL AS is_current, coalesce(batch, h.batch_id) AS batch_id
FROM customer_history h
LEFT JOIN (FROM arrivals WHERE turn = 1) a ON IF(h.is_current, h.customer_id, NULL) = a.customer_id
UNION ALL
SELECT NULL, row_id, customer_id, status, clock, next_clock, next_clock IS NULL,
       coalesce(next_batch, batch)
FROM arrivals WHERE (turn + was_current::INT) % 2 = 1"""


def scd2_on_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge one batch into the hash history, inserting a version for each new or changed hash."""
    table = _stored_history(spark, data_dir, "hash_history", _HASH_HISTORY)
    events = read_table(spark, data_dir, "event_files").dropna(subset=["id"])
    latest = last_per_key(
        events.select("id", "name", "hash", *_EVENT_ORDER), ["id"], _EVENT_ORDER
    )
    table.version_on_change(latest.drop("row_id"), tracked=["hash"], at=MONTH_END)
    return table.read()


VERSIONED_HASHES_SQL = f"""{_LATEST_EVENTS_SQL},
stored AS (
    SELECT h.*, h.is_current AND n.id IS NOT NULL AND h.hash IS DISTINCT FROM n.hash AS ends
    FROM hash_history h LEFT JOIN newest n ON h.id = n.id)
SELECT id, name, start_date, IF(ends, {MONTH_END_SQL}, s.end_date) AS end_date,
       s.is_current AND NOT ends AS is_current, hash, event_timestamp
FROM stored s
UNION ALL
SELECT id, name, {MONTH_END_SQL}, NULL, true, hash, event_timestamp FROM newest n
WHERE id IS NOT NULL AND NOT EXISTS (FROM stored s WHERE s.id = n.id AND is_current AND NOT ends)"""


def merge_expire_on_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge into the hash history, expiring changed versions but inserting only new ids."""
    table = _stored_history(spark, data_dir, "hash_history", _HASH_HISTORY)
    events = read_table(spark, data_dir, "event_files").select(
        "id", "name", "hash", *_EVENT_ORDER
    )
    latest = deduplicate_changes(events, ["id"], _EVENT_ORDER).drop(*_EVENT_ORDER)
    table.expire_on_hash(latest, "hash", at=MONTH_END)
    return table.read().drop("event_timestamp")


EXPIRED_HASHES_SQL = f"""{_LATEST_EVENTS_SQL},
stored AS (
    SELECT h.*, coalesce(h.is_current AND h.hash != n.hash, false) AS ends
    FROM hash_history h LEFT JOIN newest n ON h.id = n.id)
SELECT id, name, start_date, IF(ends, {MONTH_END_SQL}, s.end_date) AS end_date,
       s.is_current AND NOT ends AS is_current, hash
FROM stored s
UNION ALL
SELECT id, name, {MONTH_END_SQL}, NULL, true, hash FROM newest ANTI JOIN hash_history USING (id)"""


def scd_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hybrid customer SCD: Type 2 for address and status, Type 1 for name and email."""
    updates = read_table(spark, data_dir, "customer_files").dropna(
        subset=["customer_id", "load_date"]
    )
    versions = history.build_hybrid_scd_history(
        updates.drop("file_name"),
        CUSTOMERS,
        order=["load_date", *_ARRIVAL_ORDER],
        versioned=["address", "status"],
        overwritten=["name", "email"],
    )
    validity_columns = ("effective_date", "expiry_date", "is_current")
    table = create_table_from(versions, "customers")
    return table.read().select(
        "row_id", "customer_id", *CUSTOMER_ATTRIBUTES, *validity_columns
    )


MIXED_DIMENSION_SQL = """
WITH openers AS (
    SELECT * REPLACE (last_value(name) OVER whole AS name, last_value(email) OVER whole AS email)
    FROM customer_files WHERE customer_id IS NOT NULL AND load_date IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY load_date, landed_at, row_id),
           whole AS (PARTITION BY customer_id ORDER BY load_date, landed_at, row_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    QUALIFY [address, status] IS DISTINCT FROM lag([address, status]) OVER w)
SELECT row_id, customer_id, name, email, address, status, load_date AS effective_date,
       lead(load_date) OVER (PARTITION BY customer_id ORDER BY load_date, landed_at, row_id)
           AS expiry_date,
       expiry_date IS NULL AS is_current
FROM openers"""


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each customer record's attributes and classify it as new, changed or unchanged."""
    updates = read_table(spark, data_dir, "customer_files")
    changes = history.classify_changes(
        updates, CUSTOMERS.keys, _ARRIVAL_ORDER, CUSTOMER_ATTRIBUTES
    )
    return changes.select("row_id", "customer_id", "row_hash", "change_kind")


CHANGE_TYPES_SQL = """
WITH states AS (SELECT *, [name, email, address, status] AS state FROM customer_files)
SELECT row_id, customer_id,
       CASE WHEN customer_id IS NULL OR row_number() OVER w = 1 THEN 'new'
            WHEN state IS DISTINCT FROM lag(state) OVER w THEN 'changed'
            ELSE 'unchanged' END AS change_kind
FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at, row_id)"""


def _stored_history(
    spark: SparkSession, data_dir: str, table_name: str, dimension: DimensionSpec
) -> HistoryTable:
    table = HistoryTable(spark, scratch_folder(spark, table_name), dimension)
    table.replace(read_table(spark, data_dir, table_name))
    return table


def _customer_batch(updates: DataFrame, number: int, run_time: datetime) -> DataFrame:
    """Stage a version from each customer's latest record in the batch, effective at `run_time`."""
    latest = deduplicate_changes(updates, CUSTOMERS.keys, _ARRIVAL_ORDER)
    records = latest.select("row_id", *CUSTOMER_SCHEMA.names)
    return history.create_versions(
        records, CUSTOMERS, instant(run_time), number, ["row_id"]
    )
