"""Queries that run the incremental database load and its stages against a recorded change log."""

from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from laketier.functions.clock import ManualClock
from laketier.functions.shapes import create_empty_df, union_by_name
from laketier.operators.aggregates import MeasureSummary
from laketier.plans.database_load import DatabaseLoad, LayerPaths, LoadSpec, Stage
from laketier.queries.recordings import (
    FIRST_CUTOFF_SQL,
    MONTH_END,
    MONTH_END_SQL,
    RUN_TIMES,
    SECOND_CUTOFF_SQL,
    read_table,
    snapshots_per_run,
)
from laketier.sources.origins import FrameSource
from laketier.sources.scratch import materialize, managed_scratch_folder, scratch_folder

REGION_MEASURES = MeasureSummary(
    groups=("source_table", "some_dimension_column"),
    averaged="some_measure_column",
    totalled="other_measure",
)
RECORD_LOAD = LoadSpec(
    keys=("id",),
    watermark="last_updated",
    tie_breakers=("change_id",),
    rules={"measure_ok": "other_measure >= 0"},
    summarize=lambda silver_df: REGION_MEASURES.of(silver_df).drop("row_count"),
)
RECORD_COLUMNS = (
    "source_table",
    "id",
    "last_updated",
    "some_dimension_column",
    "some_measure_column",
    "other_measure",
)
_LANDING_COLUMNS = (
    "source_table string, run_no int, start_mark timestamp, source_watermark timestamp"
)

RECORD_COLUMNS_SQL = ", ".join(RECORD_COLUMNS)
INITIAL_WATERMARK_SQL = "TIMESTAMPTZ '1900-01-01 00:00:00+00'"
REGION_MEASURES_SQL = """
    source_table, some_dimension_column,
    avg(some_measure_column) AS avg_measure, sum(other_measure)::BIGINT AS total_measure"""

# Defines the CTEs `raw` (rows extracted by the three runs) and `marks` (watermarks after each run).
THREE_RUNS_SQL = f"""
WITH mark0 AS (SELECT DISTINCT source_table, {INITIAL_WATERMARK_SQL} AS mark FROM source_changes),
run1 AS (
    SELECT c.*, 1 AS run_no FROM source_changes c JOIN mark0 USING (source_table)
    WHERE last_updated > mark AND committed_at < {FIRST_CUTOFF_SQL}),
mark1 AS (
    SELECT source_table, coalesce(max(last_updated), max(mark)) AS mark
    FROM mark0 LEFT JOIN run1 USING (source_table) GROUP BY ALL),
run2 AS (
    SELECT c.*, 2 AS run_no FROM source_changes c JOIN mark1 USING (source_table)
    WHERE last_updated > mark AND committed_at < {SECOND_CUTOFF_SQL}),
mark2 AS (
    SELECT source_table, coalesce(max(last_updated), max(mark)) AS mark
    FROM mark1 LEFT JOIN run2 USING (source_table) GROUP BY ALL),
run3 AS (
    SELECT c.*, 3 AS run_no FROM source_changes c JOIN mark2 USING (source_table)
    WHERE last_updated > mark),
mark3 AS (
    SELECT source_table, coalesce(max(last_updated), max(mark)) AS mark
    FROM mark2 LEFT JOIN run3 USING (source_table) GROUP BY ALL),
raw AS (FROM run1 UNION ALL FROM run2 UNION ALL FROM run3),
marks AS (
    SELECT *, 0 AS run_no FROM mark0 UNION ALL SELECT *, 1 FROM mark1
    UNION ALL SELECT *, 2 FROM mark2 UNION ALL SELECT *, 3 FROM mark3)"""

# Adds the CTEs `newest` (each run's deduplicated input to bronze) and `silver` (the final state).
THREE_RUN_LAYERS_SQL = f"""{THREE_RUNS_SQL},
newest AS (
    FROM raw QUALIFY id IS NULL OR row_number() OVER (
        PARTITION BY source_table, id, run_no ORDER BY last_updated DESC, change_id DESC) = 1),
silver AS (
    FROM newest WHERE other_measure >= 0
    QUALIFY id IS NULL OR run_no = max(run_no) OVER (PARTITION BY source_table, id))"""

# Defines the CTEs `marked` (each change with its stored watermark) and `pending` (rows after it).
PENDING_CHANGES_SQL = f"""
marked AS (
    SELECT c.*, coalesce(last_processed_timestamp, {INITIAL_WATERMARK_SQL}) AS mark
    FROM source_changes c LEFT JOIN control_marks ON source_table = table_name),
pending AS (FROM marked WHERE last_updated > mark)"""


class SimulatedFailure(RuntimeError):
    """An injected job failure, used to test recovery."""


class SimulatedKill(BaseException):
    """Simulates process termination: no error handler runs and nothing is logged."""


def incremental_load_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after three end-to-end runs, from extraction to maintenance and run logging."""
    return _load_month(spark, data_dir, RECORD_LOAD).gold.read()


GOLD_AFTER_THREE_RUNS_SQL = f"""{THREE_RUN_LAYERS_SQL}
SELECT {REGION_MEASURES_SQL} FROM silver GROUP BY ALL"""


def extract_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw layer after three runs: each extracted row once, with its run number."""
    raw_df = _extract_month(spark, data_dir, RECORD_LOAD)
    extra_columns = ("customer_id", "remark", "source_watermark", "run_no")
    return raw_df.select("change_id", *RECORD_COLUMNS, *extra_columns)


RAW_LAYER_SQL = f"""{THREE_RUNS_SQL}
SELECT change_id, {RECORD_COLUMNS_SQL}, customer_id, remark,
       last_updated AS source_watermark, run_no
FROM raw"""


def raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after three runs: the latest row per key, with validation and audit columns."""
    load = _load_month(spark, data_dir, replace(RECORD_LOAD, last_stage=Stage.BRONZE))
    audit_columns = ("is_valid", "run_no", "ingestion_timestamp")
    return load.bronze.read().select("change_id", *RECORD_COLUMNS, *audit_columns)


BRONZE_LAYER_SQL = f"""{THREE_RUN_LAYERS_SQL}
SELECT change_id, {RECORD_COLUMNS_SQL}, coalesce(other_measure >= 0, false) AS is_valid, run_no,
       [{FIRST_CUTOFF_SQL}, {SECOND_CUTOFF_SQL}, {MONTH_END_SQL}][run_no] AS ingestion_timestamp
FROM newest QUALIFY id IS NULL OR run_no = max(run_no) OVER (PARTITION BY source_table, id)"""


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after three runs. A key whose latest row is invalid keeps its prior valid row."""
    load = _load_month(spark, data_dir, replace(RECORD_LOAD, last_stage=Stage.SILVER))
    return load.silver.read().select("change_id", *RECORD_COLUMNS, "run_no")


SILVER_LAYER_SQL = f"""{THREE_RUN_LAYERS_SQL}
SELECT change_id, {RECORD_COLUMNS_SQL}, run_no FROM silver"""


def incremental_load_next_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after one incremental run starting from the stored watermarks and silver table."""
    load = _load_with_stored_watermarks(
        spark, data_dir, replace(RECORD_LOAD, last_stage=Stage.GOLD)
    )
    load.silver.replace(read_table(spark, data_dir, "silver_records"))
    load.run(_change_log_source(spark, data_dir))
    return load.gold.read()


GOLD_AFTER_NEXT_RUN_SQL = f"""
WITH {PENDING_CHANGES_SQL},
newest AS (
    FROM pending QUALIFY id IS NULL OR row_number() OVER (
        PARTITION BY source_table, id ORDER BY last_updated DESC, change_id DESC) = 1),
valid AS (SELECT {RECORD_COLUMNS_SQL} FROM newest WHERE other_measure >= 0),
silver AS (
    SELECT valid.* FROM valid LEFT JOIN silver_records USING (source_table, id)
    UNION ALL
    SELECT {RECORD_COLUMNS_SQL} FROM silver_records ANTI JOIN valid USING (source_table, id))
SELECT {REGION_MEASURES_SQL} FROM silver GROUP BY ALL"""


def watermark_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's stored watermark and backlog of pending rows, as a dry run."""
    load = _load_with_stored_watermarks(spark, data_dir, RECORD_LOAD)
    return load.extraction.backlog(_change_log_source(spark, data_dir))


BACKLOG_SQL = f"""
WITH {PENDING_CHANGES_SQL}
SELECT source_table, mark, count(time) AS pending_rows, min(time) AS oldest_pending,
       max(time) AS newest_pending
FROM (SELECT *, IF(last_updated > mark, last_updated, NULL) AS time FROM marked) GROUP BY ALL"""


def watermark_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control table after one more extraction, showing each source table's progress."""
    load = _load_with_stored_watermarks(spark, data_dir, RECORD_LOAD)
    load.extraction.run(FrameSource(read_table(spark, data_dir, "source_changes")))
    return load.control.read().selectExpr(
        "table_name",
        "coalesce(previous_mark, last_processed_timestamp) AS previous_mark",
        "coalesce(new_rows, 0) AS new_rows",
        "last_processed_timestamp",
        "processed_at",
    )


ADVANCED_WATERMARKS_SQL = f"""
WITH {PENDING_CHANGES_SQL}
SELECT source_table AS table_name, mark AS previous_mark,
       count(*) FILTER (last_updated > mark) AS new_rows,
       greatest(mark, max(last_updated)) AS last_processed_timestamp,
       {MONTH_END_SQL} AS processed_at
FROM marked GROUP BY source_table, mark
UNION ALL
SELECT table_name, last_processed_timestamp, 0, last_processed_timestamp, processed_at
FROM control_marks ANTI JOIN source_changes ON source_table = table_name"""


def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log of three extractions, where the second fails once before writing to raw."""
    spec = replace(RECORD_LOAD, last_stage=Stage.MARKS)
    return _load_month(spark, data_dir, spec, {2: Stage.RAW}).log.table.read()


LOGGED_ATTEMPTS_SQL = f"""{THREE_RUNS_SQL},
attempts AS (
    SELECT source_table, run_no, IF(run_no = 2, 2, 1) AS attempt, 'SUCCESS' AS status,
           count(change_id) AS records_processed, mark AS last_watermark
    FROM marks LEFT JOIN raw USING (source_table, run_no) WHERE run_no > 0
    GROUP BY source_table, run_no, mark
    UNION ALL
    SELECT source_table, 2, 1, 'FAILED', 0, mark FROM mark1)
SELECT *, [{FIRST_CUTOFF_SQL}, {SECOND_CUTOFF_SQL}, {MONTH_END_SQL}][run_no] AS run_time
FROM attempts"""


def incremental_load_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover runs killed after their raw and bronze writes; return row counts and watermarks."""
    spec = replace(RECORD_LOAD, last_stage=Stage.SILVER)
    load = _load_month(
        spark, data_dir, spec, {2: Stage.MARKS, 3: Stage.SILVER}, SimulatedKill
    )
    report_df = load.control.read().selectExpr(
        "table_name AS source_table", "last_processed_timestamp AS mark"
    )
    for name, table in (("raw_rows", load.raw), ("bronze_rows", load.bronze)):
        counts_df = table.read().groupBy("source_table").agg(count("*").alias(name))
        report_df = report_df.join(counts_df, "source_table", "left")
    return report_df.select("source_table", "raw_rows", "bronze_rows", "mark").fillna(0)


UNINTERRUPTED_COUNTS_SQL = f"""{THREE_RUNS_SQL}
SELECT source_table, count(change_id) AS raw_rows,
       count(DISTINCT id) + count(change_id) FILTER (id IS NULL) AS bronze_rows, mark
FROM mark3 LEFT JOIN raw USING (source_table) GROUP BY source_table, mark"""


def incremental_load_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every insert and update made to bronze and silver by three end-to-end runs."""
    load = _load_month(spark, data_dir, replace(RECORD_LOAD, capture_changes=True))
    columns = "commit_version AS run_no", "change_type", "change_id", *RECORD_COLUMNS
    return union_by_name(
        load.changes(layer).selectExpr(f"'{name}' AS layer", *columns)
        for name, layer in (("bronze", load.bronze), ("silver", load.silver))
    )


LAYER_CHANGES_SQL = f"""{THREE_RUN_LAYERS_SQL},
offers AS (
    SELECT 'bronze' AS layer, * FROM newest
    UNION ALL SELECT 'silver', * FROM newest WHERE other_measure >= 0),
steps AS (
    SELECT *, id IS NULL OR lag(run_no) OVER key IS NULL AS is_new,
           IF(id IS NULL, NULL, lead(run_no) OVER key) AS replaced_in
    FROM offers WINDOW key AS (PARTITION BY layer, source_table, id ORDER BY run_no))
SELECT layer, run_no, IF(is_new, 'insert', 'update_postimage') AS change_type, change_id,
       {RECORD_COLUMNS_SQL}
FROM steps
UNION ALL
SELECT layer, replaced_in, 'update_preimage', change_id, {RECORD_COLUMNS_SQL}
FROM steps WHERE replaced_in IS NOT NULL"""


def rebuild_layers_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gold after three runs without quality rules to gold rebuilt from raw with them."""
    spec = replace(RECORD_LOAD, summarize=REGION_MEASURES.of)
    lenient_load = _load_month(spark, data_dir, replace(spec, rules={}))
    measures = "row_count", "avg_measure", "total_measure"
    old_gold_df = lenient_load.gold.read().withColumnsRenamed(
        {name: f"old_{name}" for name in measures}
    )
    strict_load = DatabaseLoad(spark, lenient_load.paths, spec, lenient_load.clock)
    strict_load.rebuild()
    grouped = union_by_name([old_gold_df, strict_load.gold.read()]).groupBy(
        *REGION_MEASURES.groups
    )
    measure_columns = (
        f"{prefix}{name}" for prefix in ("old_", "") for name in measures
    )
    comparison_df = grouped.agg(*(F.max(name).alias(name) for name in measure_columns))
    return comparison_df.fillna(0, ["old_row_count", "row_count"])


RESTATED_GOLD_SQL = f"""{THREE_RUN_LAYERS_SQL},
both_silvers AS (
    SELECT *, true AS is_old FROM newest
    QUALIFY id IS NULL OR run_no = max(run_no) OVER (PARTITION BY source_table, id)
    UNION ALL SELECT *, false FROM silver)
SELECT source_table, some_dimension_column,
       count(*) FILTER (is_old) AS old_row_count,
       avg(some_measure_column) FILTER (is_old) AS old_avg_measure,
       (sum(other_measure) FILTER (is_old))::BIGINT AS old_total_measure,
       count(*) FILTER (NOT is_old) AS row_count,
       avg(some_measure_column) FILTER (NOT is_old) AS avg_measure,
       (sum(other_measure) FILTER (NOT is_old))::BIGINT AS total_measure
FROM both_silvers GROUP BY ALL"""


def rebuild_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver's change feed for a rebuild with quality rules after three runs without them."""
    spec = replace(RECORD_LOAD, capture_changes=True, last_stage=Stage.SILVER)
    lenient_load = _load_month(spark, data_dir, replace(spec, rules={}))
    strict_load = DatabaseLoad(spark, lenient_load.paths, spec, lenient_load.clock)
    strict_load.rebuild()
    changes_df = strict_load.changes(
        strict_load.silver, from_version=len(RUN_TIMES) + 1
    )
    return changes_df.select(
        "commit_version", "change_type", "change_id", *RECORD_COLUMNS
    )


RESTATED_SILVER_SQL = f"""{THREE_RUN_LAYERS_SQL},
lenient AS (
    FROM newest QUALIFY id IS NULL OR run_no = max(run_no) OVER (PARTITION BY source_table, id)),
differing AS (
    SELECT *, true AS is_old FROM (FROM lenient EXCEPT ALL FROM silver)
    UNION ALL SELECT *, false FROM (FROM silver EXCEPT ALL FROM lenient))
SELECT 4 AS commit_version,
       IF(count(id) OVER (PARTITION BY source_table, id) = 2,
          IF(is_old, 'update_preimage', 'update_postimage'),
          IF(is_old, 'delete', 'insert')) AS change_type,
       change_id, {RECORD_COLUMNS_SQL}
FROM differing"""


def extract_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw layer with a 48-hour watermark lookback, flagging the late rows it recovers."""
    raw_df = _extract_month(
        spark, data_dir, replace(RECORD_LOAD, lookback=timedelta(hours=48))
    )
    is_recovered = "last_updated <= start_mark AS is_recovered"
    return raw_df.selectExpr(
        "change_id", "source_table", "id", "last_updated", "run_no", is_recovered
    )


RAW_WITH_LOOKBACK_SQL = f"""{THREE_RUNS_SQL}
SELECT change_id, source_table, id, last_updated, m.run_no + 1 AS run_no,
       last_updated <= mark AS is_recovered
FROM source_changes JOIN marks m USING (source_table)
WHERE last_updated > mark - INTERVAL 48 HOURS
  AND (m.run_no = 2 OR committed_at < [{FIRST_CUTOFF_SQL}, {SECOND_CUTOFF_SQL}][m.run_no + 1])
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY m.run_no) = 1"""


def backfill_in_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the stored watermarks in one-week windows and summarize each round."""
    load = _load_with_stored_watermarks(spark, data_dir, RECORD_LOAD)
    load.extraction.backfill(_change_log_source(spark, data_dir), timedelta(hours=168))
    raw_df = (
        load.raw.read()
        if load.raw.exists()
        else create_empty_df(spark, _LANDING_COLUMNS)
    )
    return raw_df.groupBy("source_table", col("run_no").alias("round_no")).agg(
        F.min("start_mark").alias("mark_before"),
        F.max("source_watermark").alias("mark_after"),
        count("*").alias("records_processed"),
    )


BACKFILL_STEPS_SQL = f"""
WITH RECURSIVE {PENDING_CHANGES_SQL},
steps AS (
    SELECT DISTINCT source_table, 0 AS round_no, mark AS mark_before, mark AS mark_after,
           0::BIGINT AS records_processed
    FROM pending
    UNION ALL
    SELECT source_table, round_no + 1, mark_after, max(last_updated), count(*)
    FROM (
        FROM steps JOIN pending USING (source_table) WHERE last_updated > mark_after
        QUALIFY last_updated
            < min(last_updated) OVER (PARTITION BY source_table) + INTERVAL 168 HOURS)
    GROUP BY source_table, round_no, mark_after)
FROM steps WHERE round_no > 0"""


def _new_load(spark: SparkSession, spec: LoadSpec, clock: ManualClock) -> DatabaseLoad:
    return DatabaseLoad(
        spark, LayerPaths.under(scratch_folder(spark, "load")), spec, clock
    )


def _load_with_stored_watermarks(
    spark: SparkSession, data_dir: str, spec: LoadSpec
) -> DatabaseLoad:
    load = _new_load(spark, spec, ManualClock(MONTH_END))
    load.control.table.replace(read_table(spark, data_dir, "control_marks"))
    return load


def _change_log_source(spark: SparkSession, data_dir: str) -> FrameSource:
    """Return the change log source, materializing its table names to avoid a lookup on every run."""
    source = FrameSource(read_table(spark, data_dir, "source_changes"))
    return replace(source, names=materialize(source.tables()))


def _iter_run_sources(
    spark: SparkSession, data_dir: str, clock: ManualClock
) -> Iterator[FrameSource]:
    """Yield a source snapshot for each run of the month, setting ``clock`` to that run's time."""
    source = _change_log_source(spark, data_dir)
    for run_time, snapshot_df in zip(
        RUN_TIMES, snapshots_per_run(source.frame, "committed_at"), strict=True
    ):
        clock.now = run_time
        yield replace(source, frame=snapshot_df)


def _extract_month(spark: SparkSession, data_dir: str, spec: LoadSpec) -> DataFrame:
    clock = ManualClock(RUN_TIMES[0])
    load = _new_load(spark, spec, clock)
    for source in _iter_run_sources(spark, data_dir, clock):
        load.extraction.run(source)
    return load.raw.read()


def _load_month(
    spark: SparkSession,
    data_dir: str,
    spec: LoadSpec,
    fail_before: Mapping[int, Stage] | None = None,
    stop: type[BaseException] = SimulatedFailure,
) -> DatabaseLoad:
    """Run each load from stored state only. Runs in ``fail_before`` raise ``stop``, then retry."""
    clock = ManualClock(RUN_TIMES[0])
    root = managed_scratch_folder(spark, "load")
    paths = LayerPaths.under(root.path)
    make_load = partial(DatabaseLoad, spark, paths, spec, clock, root.remove_path)
    for run_no, source in enumerate(_iter_run_sources(spark, data_dir, clock), start=1):
        if fail_before and run_no in fail_before:
            with suppress(stop):
                make_load().run(
                    source, partial(_fail_before_stage, fail_before[run_no], stop)
                )
        make_load().run(source)
    return make_load()


def _fail_before_stage(fatal: Stage, stop: type[BaseException], stage: Stage) -> None:
    if stage == fatal:
        raise stop(f"stopped before stage {stage.name}")
