"""Permanent data deletion: scheduled retention cleanup and immediate erasure on request."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from laketier.functions.clock import ManualClock
from laketier.functions.shapes import union_by_name
from laketier.operators.dedup import last_per_key
from laketier.operators.file_listing import RETENTION
from laketier.plans.dimension_load import CUSTOMERS, DimensionLoad
from laketier.plans.erasure import erase
from laketier.plans.event_job import EventJob
from laketier.queries.customer_load import RECORDED_ORDER, parquet_intake
from laketier.queries.event_job import ARRIVAL_RANK_SQL
from laketier.queries.recordings import DELIVERY_SQL, RUN_TIMES, deliver, read_table
from laketier.session import run_concurrently
from laketier.sources.scratch import materialize, managed_scratch_folder
from laketier.sources.table import Table

# The customer id column of each table.
_CUSTOMER_COLUMNS = {
    "customer_history": "customer_id",
    "customer_files": "customer_id",
    "event_files": "id",
    "hash_history": "id",
    "silver_records": "customer_id",
}


def scheduled_loads_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report storage metrics for the event job and customer load tables after each scheduled run.

    Each run starts from persisted state only, compacts, and vacuums expired files from all runs.
    """
    root = managed_scratch_folder(spark, "schedule")
    events_dir = f"{root.path}/events"
    customers_dir = f"{root.path}/customers"
    deliveries = (
        deliver(read_table(spark, data_dir, "event_files"), f"{events_dir}/landing"),
        deliver(
            read_table(spark, data_dir, "customer_files"), f"{customers_dir}/landing"
        ),
    )
    reports = []
    for run_time, run_no, _ in zip(RUN_TIMES, *deliveries, strict=True):
        retention_options = {
            "clock": ManualClock(run_time),
            "on_expired": root.remove_path,
        }
        job = EventJob(spark, f"{events_dir}/landing", events_dir, **retention_options)
        load = DimensionLoad(
            spark, customers_dir, arrival_order=RECORDED_ORDER, **retention_options
        )
        customer_source = parquet_intake(spark, f"{customers_dir}/landing")
        run_concurrently(spark, [job.run, partial(load.run, customer_source)])
        tables = {
            "bronze": job.bronze,
            "silver": job.silver,
            "history": job.history,
            "summary": job.summary,
            "customers": load.history,
        }
        table_reports = (
            _storage_report(run_no, name, table) for name, table in tables.items()
        )
        reports.append(materialize(union_by_name(table_reports)))
    return union_by_name(reports)


ROWS_AFTER_EACH_RUN_SQL = f"""
WITH runs AS (SELECT range::INT AS run_no FROM range(1, 4)),
bronze AS (FROM runs JOIN event_files ON {DELIVERY_SQL} <= run_no),
customers AS (FROM runs JOIN customer_files ON {DELIVERY_SQL} <= run_no),
silver AS (
    FROM runs JOIN (FROM event_files QUALIFY {ARRIVAL_RANK_SQL} = 1) ON {DELIVERY_SQL} <= run_no),
history AS (
    FROM silver WHERE id IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY run_no, id ORDER BY event_timestamp, row_id)
    QUALIFY row_number() OVER w = 1 OR hash IS DISTINCT FROM lag(hash) OVER w),
summary AS (
    SELECT DISTINCT run_no, timezone('UTC', max(event_timestamp))::DATE
    FROM history GROUP BY run_no, id),
counts AS (
    UNPIVOT (
        SELECT run_no,
               (SELECT count(*) FROM bronze WHERE run_no = r.run_no) AS bronze,
               (SELECT count(*) FROM silver WHERE run_no = r.run_no) AS silver,
               (SELECT count(*) FROM history WHERE run_no = r.run_no) AS history,
               (SELECT count(*) FROM summary WHERE run_no = r.run_no) AS summary,
               (SELECT count(*) FROM customers WHERE run_no = r.run_no) AS customers
        FROM runs r)
    ON bronze, silver, history, summary, customers INTO NAME table_name VALUE table_rows)
SELECT *, lag(table_rows) OVER (PARTITION BY table_name ORDER BY run_no) AS previous_rows,
       0::BIGINT AS overdue_files
FROM counts"""


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed customers from five table copies; return an audit row per customer and table.

    Their silver records are still needed for totals, so those are unlinked instead of deleted.
    """
    root = managed_scratch_folder(spark, "erasure")
    versions = read_table(spark, data_dir, "customer_history")
    closed = last_per_key(versions, CUSTOMERS.keys, CUSTOMERS.order).where(
        "status = 'closed'"
    )
    subjects = materialize(closed.select("customer_id"))

    def erase_from(name: str) -> DataFrame:
        table = Table(spark, f"{root.path}/{name}")
        id_col = _CUSTOMER_COLUMNS[name]
        table.replace(read_table(spark, data_dir, name))
        report = erase(
            table, id_col, subjects, root.remove_path, unlink=name == "silver_records"
        )
        return report.select(
            col("subject").alias("customer_id"),
            lit(name).alias("table_name"),
            "rows_erased",
            "rows_left",
            lit(table.read().count()).cast("long").alias("table_rows"),
        )

    return union_by_name(
        run_concurrently(
            spark, (partial(erase_from, name) for name in _CUSTOMER_COLUMNS)
        )
    )


_MENTIONS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {column} AS customer_id FROM {name}"
    for name, column in _CUSTOMER_COLUMNS.items()
)
ERASURE_RECEIPTS_SQL = f"""
WITH closed AS (
    SELECT customer_id FROM customer_history WHERE customer_id IS NOT NULL
    QUALIFY status = 'closed' AND row_number() OVER (
        PARTITION BY customer_id ORDER BY effective_date DESC, surrogate_key DESC) = 1),
mentions AS (SELECT *, 1 AS found FROM ({_MENTIONS_SQL})),
erased AS (
    SELECT customer_id, table_name, count(found) AS rows_erased
    FROM (SELECT customer_id, unnest({list(_CUSTOMER_COLUMNS)}) AS table_name FROM closed)
    LEFT JOIN mentions USING (customer_id, table_name) GROUP BY ALL)
SELECT *, 0::BIGINT AS rows_left,
       (SELECT count(*) FROM mentions WHERE table_name = e.table_name) - IF(
           table_name = 'silver_records', 0, sum(rows_erased) OVER (PARTITION BY table_name)
       )::BIGINT AS table_rows
FROM erased e"""


def _storage_report(run_no: int, name: str, table: Table) -> DataFrame:
    """Return a single-row report of a table's row counts, file counts and size in storage."""
    previous = table.version_before(table.clock())
    oldest_retained = table.version_before(table.clock() - RETENTION).number
    retained = (
        version.number
        for version in table.versions()
        if version.number >= oldest_retained
    )
    expired_files = table.all_files().subtract(
        union_by_name(map(table.files, retained))
    )
    previous_rows = table.read(previous.number).count() if previous.number else None
    return table.files().agg(
        lit(run_no).alias("run_no"),
        lit(name).alias("table_name"),
        lit(table.read().count()).cast("long").alias("table_rows"),
        lit(previous_rows).cast("long").alias("previous_rows"),
        lit(expired_files.count()).cast("long").alias("overdue_files"),
        count("*").alias("live_files"),
        coalesce(F.sum("size_bytes"), lit(0)).alias("live_bytes"),
    )
