"""SCD Type 1 merges of the recorded change log into the silver layer."""

from contextlib import suppress
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    input_file_name,
    lit,
    substring_index,
    when,
)

from laketier.functions.clock import instant
from laketier.operators.change_feed import get_latest_changes
from laketier.operators.dedup import deduplicate_changes
from laketier.operators.merge import (
    DuplicateKeyError,
    key_conflicts,
    merge_action,
    upsert,
)
from laketier.plans.merging import merge_into, apply_changes_into, upsert_into
from laketier.queries.database_load import RECORD_COLUMNS, RECORD_COLUMNS_SQL
from laketier.queries.recordings import MONTH_END, read_table, create_table_from
from laketier.sources.scratch import scratch_folder
from laketier.sources.sized import partition_by_key_range
from laketier.sources.table import Table

_KEYS = ("source_table", "id")
_VERSION_ORDER = ("last_updated", "change_id")
_MIN_FILES = 32

_LATEST_CHANGES_SQL = """
WITH newest AS (
    FROM source_changes QUALIFY id IS NULL OR row_number() OVER (
        PARTITION BY source_table, id ORDER BY last_updated DESC NULLS LAST, change_id DESC) = 1)"""


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest change per key into silver and return each row with its merge action."""
    silver = create_table_from(read_table(spark, data_dir, "silver_records"), "silver")
    source = deduplicate_changes(
        read_table(spark, data_dir, "source_changes"), _KEYS, _VERSION_ORDER
    )
    merge_into(silver, source, _KEYS, partial(upsert, keys=_KEYS, number=1))
    action = merge_action(1).alias("merge_action")
    return silver.read().select(*RECORD_COLUMNS, "customer_id", action)


UPSERTED_RECORDS_SQL = f"""{_LATEST_CHANGES_SQL},
stored AS (SELECT source_table, id, 'updated' AS action FROM silver_records)
SELECT {RECORD_COLUMNS_SQL}, customer_id, coalesce(action, 'inserted') AS merge_action
FROM newest LEFT JOIN stored USING (source_table, id)
UNION ALL
SELECT {RECORD_COLUMNS_SQL}, customer_id, 'kept'
FROM silver_records ANTI JOIN newest USING (source_table, id)"""


def merge_small_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a small daily batch into range-partitioned silver and report the rewritten files."""
    records = read_table(spark, data_dir, "silver_records")
    rows_per_file = ceil(records.count() / _MIN_FILES)
    silver = Table(spark, scratch_folder(spark, "silver"), rows_per_file=rows_per_file)
    silver.replace(partition_by_key_range(records, _KEYS))
    initial_folder = next(iter(silver.version().folders))

    def to_relative_path(path: Column) -> Column:
        return substring_index(path, "/", -2)

    def merge(target: DataFrame, source: DataFrame) -> DataFrame:
        return upsert(
            target.withColumn("old_file", to_relative_path(input_file_name())),
            source,
            _KEYS,
        )

    changes = deduplicate_changes(
        read_table(spark, data_dir, "day_changes"), _KEYS, _VERSION_ORDER
    )
    merge_into(silver, changes, _KEYS, merge, spare_files=True)
    merged = silver.read_with_files().withColumn(
        "data_file", to_relative_path(col("data_file"))
    )
    unchanged_file = when(col("data_file").startswith(initial_folder), col("data_file"))
    merged = merged.withColumn("old_file", coalesce(unchanged_file, "old_file"))
    file_counts = merged.selectExpr(
        "count(DISTINCT old_file) AS files_before",
        "count(DISTINCT nullif(old_file, data_file)) AS files_rewritten",
    ).first()
    totals = {
        name: lit(count).cast("long") for name, count in file_counts.asDict().items()
    }
    return merged.select(
        *RECORD_COLUMNS, "customer_id", "old_file", "data_file"
    ).withColumns(totals)


RECORDS_AFTER_ONE_DAY_SQL = f"""
WITH source_changes AS (FROM day_changes)
SELECT * EXCLUDE (merge_action) FROM ({UPSERTED_RECORDS_SQL})"""


def merge_upsert_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into silver with schema evolution: add source-only columns, keep target-only ones."""
    silver = create_table_from(read_table(spark, data_dir, "silver_records"), "silver")
    changes = read_table(spark, data_dir, "source_changes")
    upsert_into(silver, changes, _KEYS, newest_by=_VERSION_ORDER, evolve=True)
    columns = (
        "last_updated",
        "other_measure",
        "ingestion_timestamp",
        "change_id",
        "remark",
    )
    return silver.read().select(*_KEYS, *columns)


SCHEMA_EVOLVED_RECORDS_SQL = f"""{_LATEST_CHANGES_SQL}
SELECT source_table, id,
       IF(change_id IS NULL, s.last_updated, n.last_updated) AS last_updated,
       IF(change_id IS NULL, s.other_measure, n.other_measure) AS other_measure,
       ingestion_timestamp, change_id, remark
FROM silver_records s FULL JOIN newest n USING (source_table, id)"""


def merge_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply CDC inserts, updates and deletes to silver in commit order and return the result."""
    records = read_table(spark, data_dir, "silver_records")
    silver = create_table_from(
        records.withColumn("change_id", lit(None).cast("bigint")), "silver"
    )
    changes = get_latest_changes(
        read_table(spark, data_dir, "source_changes"),
        read_table(spark, data_dir, "source_deletes"),
        _KEYS,
        ("committed_at", "change_id"),
    )
    audit_columns = {
        "source_watermark": col("last_updated"),
        "ingestion_timestamp": instant(MONTH_END),
    }
    apply_changes_into(silver, changes.withColumns(audit_columns), _KEYS)
    return silver.read().select(*RECORD_COLUMNS, "change_id")


MIRRORED_RECORDS_SQL = f"""
WITH captured AS (
    SELECT *, false AS is_delete FROM source_changes
    UNION ALL BY NAME SELECT *, true AS is_delete FROM source_deletes),
final AS (
    FROM captured WHERE id IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY source_table, id
        ORDER BY committed_at DESC, is_delete DESC, change_id DESC) = 1)
SELECT {RECORD_COLUMNS_SQL}, change_id FROM final WHERE NOT is_delete
UNION ALL
SELECT {RECORD_COLUMNS_SQL}, NULL FROM silver_records ANTI JOIN final USING (source_table, id)"""


def merge_duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to upsert the change log without deduplicating it, and return the conflicting keys."""
    records = read_table(spark, data_dir, "silver_records")
    changes = read_table(spark, data_dir, "source_changes")
    with suppress(DuplicateKeyError):
        upsert_into(create_table_from(records, "silver"), changes, _KEYS)
    return key_conflicts(records, changes, _KEYS)


DUPLICATE_KEYS_SQL = """
WITH s AS (SELECT source_table, id, count(*) AS n FROM source_changes GROUP BY ALL),
t AS (SELECT source_table, id, count(*) AS n FROM silver_records GROUP BY ALL)
SELECT source_table, id, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
       CASE WHEN s.n > 1 AND t.n > 0 THEN 'ambiguous_update'
            WHEN s.n > 1 THEN 'duplicate_insert' ELSE 'duplicate_target' END AS verdict
FROM s FULL JOIN t USING (source_table, id) WHERE id IS NOT NULL AND (s.n > 1 OR t.n > 1)"""


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the heavily skewed event feed for merging, keeping the latest row per id."""
    events = read_table(spark, data_dir, "event_files").selectExpr(
        "row_id",
        "id",
        "event_timestamp",
        "name",
        "hash",
        "payload.channel",
        "array_size(payload.tags) AS tag_count",
        "1L AS rows",
    )
    latest = deduplicate_changes(
        events, ["id"], ["event_timestamp", "row_id"], summed=["rows"]
    )
    return latest.withColumn("rows_replaced", col("rows") - 1).drop("rows")


LATEST_EVENTS_SQL = """
SELECT row_id, id, event_timestamp, name, hash, payload.channel,
       len(payload.tags)::INT AS tag_count,
       IF(id IS NULL, 0, count(*) OVER (PARTITION BY id) - 1) AS rows_replaced
FROM event_files
QUALIFY id IS NULL OR row_number() OVER (
    PARTITION BY id ORDER BY event_timestamp DESC NULLS LAST, row_id DESC) = 1"""
