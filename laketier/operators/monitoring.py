"""Load health metrics and volume forecasts from a run log that stores timestamps as strings."""

import math
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    percentile_approx,
    struct,
    substring,
    weekday,
    when,
)
from pyspark.sql.types import DateType

from laketier.functions.clock import instant
from laketier.functions.columns import is_true
from laketier.functions.parsing import parse_text, parse_timestamp
from laketier.operators.timeline import Timeline
from laketier.sources.scratch import materialize_if_needed

SUCCESS, FAILED = "SUCCESS", "FAILED"

# Days that differ from their weekday's median by more than this factor are excluded from training.
_OUTLIER_FACTOR = 3.0
# Ridge penalty, in squared days, that shrinks the trend towards zero when training data is sparse.
_TREND_PENALTY = 100.0
# Maximum factor by which the trend can move the forecast above or below the training level.
_MAX_TREND_FACTOR = 10.0


def load_health(log_df: DataFrame, stale_before: datetime) -> DataFrame:
    """Report failed and empty runs, watermark regressions and last success per ``source_table``.

    Log rows are deduplicated, and rows with unparseable timestamps are ignored.
    """
    time_cols = ["run_time", "last_watermark"]
    runs_df = (
        log_df.distinct()
        .withColumns(
            {name: parse_timestamp(col(name), fraction=True) for name in time_cols}
        )
        .dropna(subset=time_cols)
        .withColumn("succeeded", col("status") == SUCCESS)
    )
    order_cols = [*time_cols, "records_processed", "status"]
    timeline = Timeline.of(
        materialize_if_needed(runs_df), ["source_table", "succeeded"], order_cols
    )
    succeeded = col("succeeded")
    record_count = col("records_processed")
    watermark_regressed = col("last_watermark") < col("mark_before")
    last_success = F.max(when(succeeded, struct(*time_cols)))
    return (
        timeline.preceding("mark_before", "last_watermark")
        .rows()
        .groupBy("source_table")
        .agg(
            count("*").alias("runs"),
            count_if(~succeeded).alias("failed_runs"),
            count_if(succeeded & (record_count == 0)).alias("empty_runs"),
            F.sum(when(succeeded, record_count).otherwise(0)).alias("total_records"),
            count_if(succeeded & watermark_regressed).alias("mark_regressions"),
            last_success["run_time"].alias("last_success"),
            last_success["last_watermark"].alias("last_mark"),
        )
        .withColumn("is_stale", ~is_true(col("last_mark") >= instant(stale_before)))
    )


def daily_volumes(log_df: DataFrame) -> DataFrame:
    """Sum successfully loaded records as ``actual_records`` per source table and ``run_date``."""
    run_date = parse_text(substring("run_time", 1, len("yyyy-MM-dd")), DateType())
    return (
        log_df.where(col("status") == SUCCESS)
        .distinct()
        .groupBy("source_table", run_date.alias("run_date"))
        .agg(F.sum("records_processed").alias("actual_records"))
        .where(isnotnull("run_date"))
    )


def forecast_volumes(volumes_df: DataFrame, train_before: date) -> DataFrame:
    """Return the holdout days with ``predicted_records`` and ``baseline_records`` (training mean).

    Each table is modelled on the log scale as a level per weekday plus one linear trend, fitted by
    least squares to its ``daily_volumes`` before ``train_before``, excluding full reloads and other
    outliers. A table has one row per calendar day, so the window partitions stay small.
    """
    is_training = col("run_date") < lit(train_before)
    features_df = volumes_df.withColumns(
        {
            "day": datediff("run_date", lit(train_before)),
            "weekday": weekday("run_date"),
            "trained": when(is_training, col("actual_records")),
            "size": when(is_training, log1p(greatest("actual_records", lit(0)))),
        }
    )
    table_window = _full_group_window("source_table")
    weekday_window = _full_group_window("source_table", "weekday")
    day, log_volume = col("day"), col("size")

    weekday_median = percentile_approx(log_volume, 0.5).over(weekday_window)
    flagged_df = features_df.withColumn(
        "baseline_records", avg("trained").over(table_window)
    ).withColumn(
        "is_usual", F.abs(log_volume - weekday_median) <= math.log(_OUTLIER_FACTOR)
    )

    def mask_outliers(value: Column) -> Column:
        return when(col("is_usual"), value)

    def compute_weekday_mean(value: Column) -> Column:
        """Return the weekday's mean, or the table's mean if the weekday has no training data."""
        return coalesce(
            *(
                avg(mask_outliers(value)).over(window)
                for window in (weekday_window, table_window)
            )
        )

    centred_df = flagged_df.withColumns(
        {
            "level": compute_weekday_mean(log_volume),
            "offset": day - compute_weekday_mean(day),
        }
    )
    level, offset = col("level"), col("offset")
    slope = F.sum(mask_outliers(offset * (log_volume - level))).over(table_window) / (
        F.sum(mask_outliers(offset * offset)).over(table_window) + _TREND_PENALTY
    )
    max_trend = lit(math.log(_MAX_TREND_FACTOR))
    trend = greatest(-max_trend, least(max_trend, slope * offset))
    return (
        centred_df.withColumn(
            "predicted_records", greatest(expm1(level + trend), lit(0.0))
        )
        .where(~is_training & isnotnull("baseline_records"))
        .select(*volumes_df.columns, "baseline_records", "predicted_records")
    )


def _full_group_window(*partition_cols: str) -> WindowSpec:
    """Build an unbounded window, ordered by date so that floating-point sums are deterministic."""
    window = Window.partitionBy(*partition_cols).orderBy("run_date")
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
