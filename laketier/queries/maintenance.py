"""Table maintenance, run on files written from the recorded data or planned from a file listing."""

from functools import reduce
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, when

from laketier.functions.clock import ManualClock, instant, utc_midnight
from laketier.operators import file_listing
from laketier.plans import maintenance
from laketier.queries.recordings import (
    CUTOFFS,
    DELIVERY_SQL,
    MONTH_END,
    MONTH_END_SQL,
    SECOND_CUTOFF_SQL,
    split_by_cutoffs,
    read_table,
    snapshots_per_run,
)
from laketier.sizing import shuffle_partition_count, sort_partition_count
from laketier.sources.scratch import scratch_folder
from laketier.sources.sized import folder_sizes, write_sized
from laketier.sources.table import Table

_VERSION_TIMES = (*CUTOFFS, utc_midnight(2024, 1, 31))

_FILE_STATES_SQL = f"""
WITH files AS (
    SELECT *, is_committed AND superseded_at IS NULL AS is_live,
           coalesce(superseded_at, modified_at) AS unused_since,
           NOT is_live AND unused_since < {MONTH_END_SQL} - INTERVAL 168 HOURS AS is_expired
    FROM storage_files)"""


def table_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which versions remain readable after three overwrites, compaction and expiration."""
    clock = ManualClock(_VERSION_TIMES[0])
    table = Table(spark, scratch_folder(spark, "table"), clock=clock)
    snapshots = snapshots_per_run(
        read_table(spark, data_dir, "source_changes"), "committed_at"
    )
    for commit_time, snapshot in zip(_VERSION_TIMES, snapshots, strict=True):
        clock.now = commit_time
        table.replace(snapshot.repartition(shuffle_partition_count(spark), "change_id"))
    clock.now = MONTH_END
    if not maintenance.compact(table):
        # With nothing to compact, still record maintenance as a no-op version that keeps all files.
        table.rewrite(lambda df: df, files=[])

    all_versions = table.versions()
    maintenance.expire_versions(table)
    retained_versions = {version.number for version in table.versions()}
    reports = []
    for version, next_version in zip_longest(all_versions, all_versions[1:]):
        is_retained = version.number in retained_versions
        snapshot = table.read(version.number) if is_retained else spark.range(0)
        superseded_at = instant(next_version.written_at) if next_version else lit(None)
        reports.append(
            snapshot.agg(
                lit(version.number).alias("table_version"),
                superseded_at.alias("superseded_at"),
                lit(is_retained).alias("is_retained"),
                when(lit(is_retained), count("*")).alias("row_count"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


RETAINED_VERSIONS_SQL = f"""
SELECT 1 AS table_version, {SECOND_CUTOFF_SQL} AS superseded_at, false AS is_retained,
       NULL::BIGINT AS row_count
UNION ALL
SELECT 2, TIMESTAMPTZ '{_VERSION_TIMES[2]}', true, count(*)
FROM source_changes WHERE committed_at < {SECOND_CUTOFF_SQL}
UNION ALL SELECT 3, {MONTH_END_SQL}, true, count(*) FROM source_changes
UNION ALL SELECT 4, NULL, true, count(*) FROM source_changes"""


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the event table's small files and return each event with its current data file."""
    table = Table(spark, scratch_folder(spark, "events"))
    events = read_table(spark, data_dir, "event_files")
    table.append(
        events.hint("rebalance", sort_partition_count(events), "file_name"),
        apart="file_name",
    )
    maintenance.compact(table)
    return table.read_with_files().select(
        "row_id",
        "primary_key",
        "event_timestamp",
        "id",
        "name",
        "payload.note",
        "data_file",
        "file_bytes",
    )


EVENT_NOTES_SQL = """
SELECT row_id, primary_key, event_timestamp, id, name, payload.note FROM event_files"""


def auto_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count small files before and after the auto-compaction that follows each of three appends."""
    table = Table(spark, scratch_folder(spark, "events"))
    reports = []
    deliveries = split_by_cutoffs(
        read_table(spark, data_dir, "event_files"), "landed_at"
    )
    for batch_id, events in enumerate(deliveries, start=1):
        table.append(
            events.repartition(sort_partition_count(events), "file_name"),
            apart="file_name",
        )
        small_files_before = maintenance.small_files(table)
        was_compacted = maintenance.auto_compact(table)
        reports.append(
            table.read()
            .agg(count("*").alias("table_rows"))
            .select(
                lit(batch_id).alias("delivery"),
                "table_rows",
                small_files_before.agg(count("*")).scalar().alias("small_before"),
                lit(was_compacted).alias("was_compacted"),
                maintenance.small_files(table)
                .agg(count("*"))
                .scalar()
                .alias("small_after"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


CUMULATIVE_DELIVERED_ROWS_SQL = f"""
SELECT range::INT AS delivery,
       (SELECT count(*) FROM event_files WHERE {DELIVERY_SQL} <= range) AS table_rows
FROM range(1, 4)"""


def sized_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all source tables at once as target-sized files and report file sizes per table."""
    changes = read_table(spark, data_dir, "source_changes")
    path = f"{scratch_folder(spark, 'sized')}/tables"
    write_sized(changes, path, "source_table", identity=["change_id"])
    written = spark.read.schema(changes.schema).parquet(path, recursiveFileLookup=True)
    return folder_sizes(written, "source_table")


ROWS_PER_TABLE_SQL = (
    "SELECT source_table, count(*) AS row_count FROM source_changes GROUP BY ALL"
)


def retention_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed files that have been unreferenced for over 168 hours and can be deleted."""
    return file_listing.sweep_expired(
        read_table(spark, data_dir, "storage_files"), MONTH_END
    )


EXPIRED_FILES_SQL = f"""{_FILE_STATES_SQL}
SELECT file_path, table_path, size_bytes, unused_since,
       IF(superseded_at IS NULL, 'uncommitted', 'superseded') AS reason
FROM files WHERE is_expired"""


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack each listed table's small live files into compaction groups of at most 128 MiB."""
    return file_listing.plan_compaction(read_table(spark, data_dir, "storage_files"))


COMPACTION_CANDIDATES_SQL = f"""{_FILE_STATES_SQL}
SELECT file_path, table_path, size_bytes FROM files
WHERE is_live AND size_bytes >= 0 AND size_bytes < 67108864
QUALIFY count(*) OVER (PARTITION BY table_path) > 1"""


def storage_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file fragmentation and live, retained and reclaimable bytes for each listed table."""
    return file_listing.summarize_storage_health(
        read_table(spark, data_dir, "storage_files"), MONTH_END
    )


STORAGE_HEALTH_SQL = f"""{_FILE_STATES_SQL}
SELECT table_path, count(*) FILTER (is_live) AS live_files,
       count(*) FILTER (is_live AND size_bytes < 67108864) AS small_files,
       sum(IF(is_live, size_bytes, 0))::BIGINT AS live_bytes,
       sum(IF(is_live OR is_expired, 0, size_bytes))::BIGINT AS retained_bytes,
       sum(IF(is_expired, size_bytes, 0))::BIGINT AS reclaimable_bytes
FROM files GROUP BY ALL"""
