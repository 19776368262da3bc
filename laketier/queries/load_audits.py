"""Source reconciliation and run log monitoring for the incremental loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from laketier.functions.clock import utc_midnight
from laketier.operators.load_audit import LoadAudit
from laketier.operators.monitoring import daily_volumes, forecast_volumes, load_health
from laketier.queries.database_load import (
    RECORD_LOAD,
    THREE_RUNS_SQL,
    THREE_RUN_LAYERS_SQL,
)
from laketier.queries.recordings import (
    CUTOFFS,
    FIRST_CUTOFF_SQL,
    SECOND_CUTOFF_SQL,
    read_table,
)

_MONTH_AUDIT = LoadAudit(CUTOFFS)


def missed_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows silently skipped by a strict high-water mark, with the reason for each."""
    missed = _MONTH_AUDIT.missed_rows(read_table(spark, data_dir, "source_changes"))
    return missed.select(
        "change_id", "source_table", "id", "last_updated", "run_no", "mark", "reason"
    )


MISSED_ROWS_SQL = f"""{THREE_RUNS_SQL}
SELECT change_id, source_table, id, last_updated, m.run_no + 1 AS run_no, mark,
       CASE WHEN last_updated IS NULL THEN 'null_timestamp'
            WHEN last_updated = mark THEN 'on_mark' ELSE 'before_mark' END AS reason
FROM source_changes JOIN marks m USING (source_table)
WHERE m.run_no = (committed_at >= {FIRST_CUTOFF_SQL})::INT
               + (committed_at >= {SECOND_CUTOFF_SQL})::INT
  AND change_id NOT IN (SELECT change_id FROM raw)"""


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that are missing or stale in the target, or remain after deletion at the source."""
    return _MONTH_AUDIT.reconcile(
        read_table(spark, data_dir, "source_changes"),
        read_table(spark, data_dir, "source_deletes"),
    )


MISMATCHED_KEYS_SQL = f"""{THREE_RUNS_SQL},
loaded AS (
    FROM raw WHERE id IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY source_table, id ORDER BY last_updated DESC, change_id DESC) = 1),
last_committed AS (
    FROM source_changes WHERE id IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY source_table, id ORDER BY committed_at DESC, change_id DESC) = 1),
truth AS (
    FROM last_committed c WHERE NOT EXISTS (
        FROM source_deletes d
        WHERE d.source_table = c.source_table AND d.id = c.id AND d.committed_at >= c.committed_at))
SELECT source_table, id,
       CASE WHEN l.change_id IS NULL THEN 'missing'
            WHEN t.change_id IS NULL THEN 'deleted_at_source' ELSE 'outdated' END AS finding,
       l.change_id AS loaded_change_id, t.change_id AS true_change_id
FROM loaded l FULL JOIN truth t USING (source_table, id)
WHERE l.change_id IS DISTINCT FROM t.change_id"""


def load_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's extracted rows by outcome: superseded, invalid, inserted or updated."""
    return _MONTH_AUDIT.row_accounting(
        read_table(spark, data_dir, "source_changes"), RECORD_LOAD.rules
    )


ROW_OUTCOMES_SQL = f"""{THREE_RUN_LAYERS_SQL},
fates AS (
    SELECT source_table, run_no,
           CASE WHEN change_id NOT IN (SELECT change_id FROM newest) THEN 'superseded'
                WHEN NOT coalesce(other_measure >= 0, false) THEN 'invalid'
                WHEN EXISTS (
                    FROM newest n WHERE n.source_table = r.source_table AND n.id = r.id
                                    AND n.run_no < r.run_no AND n.other_measure >= 0)
                THEN 'updated' ELSE 'inserted' END AS fate
    FROM raw r)
SELECT source_table, run_no, count(fate) AS extracted_rows,
       count(*) FILTER (fate = 'superseded') AS superseded_rows,
       count(*) FILTER (fate = 'invalid') AS invalid_rows,
       count(*) FILTER (fate = 'inserted') AS inserted_rows,
       count(*) FILTER (fate = 'updated') AS updated_rows
FROM marks LEFT JOIN fates USING (source_table, run_no) WHERE run_no > 0 GROUP BY ALL"""


def run_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, empty runs, watermark regressions and staleness per table."""
    return load_health(
        read_table(spark, data_dir, "run_logs"), stale_before=utc_midnight(2024, 1, 29)
    )


_LOG_TIMESTAMP_PATTERN = (
    r"'\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'"
)
LOAD_HEALTH_SQL = f"""
WITH parsed AS (
    SELECT source_table, records_processed, status = 'SUCCESS' AS ok,
           timezone('UTC', try_cast(run_time AS TIMESTAMP)) AS ran,
           timezone('UTC', try_cast(last_watermark AS TIMESTAMP)) AS mark
    FROM (SELECT DISTINCT * FROM run_logs)
    WHERE regexp_full_match(run_time, {_LOG_TIMESTAMP_PATTERN})
      AND regexp_full_match(last_watermark, {_LOG_TIMESTAMP_PATTERN})),
runs AS (
    SELECT *, lag(mark) OVER (PARTITION BY source_table, ok ORDER BY ran, mark) AS mark_before
    FROM parsed WHERE ran IS NOT NULL AND mark IS NOT NULL)
SELECT source_table, count(*) AS runs, count(*) FILTER (NOT ok) AS failed_runs,
       count(*) FILTER (ok AND records_processed = 0) AS empty_runs,
       sum(IF(ok, records_processed, 0))::BIGINT AS total_records,
       count(*) FILTER (ok AND mark < mark_before) AS mark_regressions,
       max(ran) FILTER (ok) AS last_success,
       last(mark ORDER BY ran, mark) FILTER (ok) AS last_mark,
       coalesce(last_mark < TIMESTAMPTZ '2024-01-29 00:00:00+00', true) AS is_stale
FROM runs GROUP BY source_table"""


def load_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's daily volume from 21 January with a forecast trained on earlier days."""
    volumes = daily_volumes(read_table(spark, data_dir, "run_logs"))
    return forecast_volumes(volumes, train_before=date(2024, 1, 21))


ACTUAL_AND_MEAN_VOLUMES_SQL = r"""
WITH days AS (
    SELECT source_table, try_cast(run_time[:10] AS DATE) AS run_date,
           sum(records_processed)::BIGINT AS actual_records
    FROM (SELECT DISTINCT * FROM run_logs)
    WHERE status = 'SUCCESS' AND regexp_matches(run_time, '^\d{4}-\d\d-\d\d') GROUP BY ALL),
means AS (
    SELECT source_table, avg(actual_records) AS baseline_records
    FROM days WHERE run_date < DATE '2024-01-21' GROUP BY ALL)
FROM days JOIN means USING (source_table) WHERE run_date >= DATE '2024-01-21'"""
