"""Audits of the recorded event feed: redeliveries, conflicting duplicates and source hashes."""

from pyspark.sql import DataFrame, SparkSession

from laketier.operators.redelivery import (
    find_conflicting_duplicates,
    duplicate_counts_by_file,
    find_hash_mismatches,
)
from laketier.queries.event_job import ARRIVAL_RANK_SQL
from laketier.queries.recordings import read_table

_EVENT_KEYS = ("primary_key", "event_timestamp")
_ARRIVAL_ORDER = ("landed_at", "row_id")


def file_lineage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each landed file contributed to silver and flag files with only duplicates."""
    events = read_table(spark, data_dir, "event_files")
    return duplicate_counts_by_file(
        events, _EVENT_KEYS, _ARRIVAL_ORDER, "file_name", "event_timestamp"
    )


DUPLICATE_COUNTS_BY_FILE_SQL = f"""
WITH ranked AS (
    SELECT *, {ARRIVAL_RANK_SQL} = 1 AS is_kept,
           first_value(file_name) OVER (
               PARTITION BY primary_key, event_timestamp ORDER BY landed_at, row_id) AS kept_file
    FROM event_files)
SELECT file_name, min(landed_at) AS first_landed, count(*) AS row_count,
       count(*) FILTER (is_kept) AS kept_rows,
       count(*) FILTER (NOT is_kept AND kept_file = file_name) AS repeats_within,
       count(*) FILTER (kept_file != file_name) AS repeats_across,
       min(event_timestamp) AS oldest_event, max(event_timestamp) AS newest_event,
       kept_rows = 0 AS is_redundant
FROM ranked GROUP BY file_name"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates with conflicting values, where keeping the first may discard a correction."""
    events = read_table(spark, data_dir, "event_files")
    return find_conflicting_duplicates(
        events, _EVENT_KEYS, _ARRIVAL_ORDER, ["id", "name", "hash"]
    ).selectExpr(
        *_EVENT_KEYS,
        "copies",
        "variants",
        "first.row_id AS first_row_id",
        "last.row_id AS last_row_id",
        "last_differs",
    )


CONFLICTING_DUPLICATES_SQL = """
SELECT primary_key, event_timestamp, count(*) AS copies,
       count(DISTINCT (id, name, hash)) AS variants,
       first(row_id ORDER BY landed_at, row_id) AS first_row_id,
       last(row_id ORDER BY landed_at, row_id) AS last_row_id,
       first((id, name, hash) ORDER BY landed_at, row_id)
           IS DISTINCT FROM last((id, name, hash) ORDER BY landed_at, row_id) AS last_differs
FROM event_files GROUP BY primary_key, event_timestamp HAVING variants > 1"""


def hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events where the name changed but the hash did not, or vice versa."""
    events = read_table(spark, data_dir, "event_files").dropna(
        subset=["id", "event_timestamp"]
    )
    mismatches = find_hash_mismatches(
        events, ["id"], ["event_timestamp", "row_id"], ["name"], "hash"
    )
    return mismatches.selectExpr(
        "row_id", "id", "previous.row_id AS previous_row_id", "finding", "has_null_hash"
    )


HASH_MISMATCHES_SQL = """
WITH compared AS (
    SELECT row_id, id, lag(row_id) OVER w AS previous_row_id,
           name IS DISTINCT FROM lag(name) OVER w AS name_differs,
           hash IS DISTINCT FROM lag(hash) OVER w AS hash_differs,
           hash IS NULL OR lag(hash) OVER w IS NULL AS has_null_hash
    FROM event_files WHERE id IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY id ORDER BY event_timestamp, row_id))
SELECT row_id, id, previous_row_id, IF(name_differs, 'hidden_change', 'false_change') AS finding,
       has_null_hash
FROM compared WHERE previous_row_id IS NOT NULL AND name_differs != hash_differs"""
