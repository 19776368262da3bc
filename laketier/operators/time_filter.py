"""Time range predicates that enable data skipping through Parquet statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, unix_micros

from laketier.functions.clock import utc_day_number
from laketier.functions.columns import quoted

MAX_TIME_RANGES = 256


def build_time_predicate(intervals_df: DataFrame, time_col: str, end_col: str) -> str:
    """Build a SQL predicate on ``time_col`` covering each row's ``time_col`` to ``end_col`` range.

    Rows are merged into one range per day, or per several days to stay within ``MAX_TIME_RANGES``,
    so the predicate may also match timestamps outside the input intervals.
    """
    bound_exprs = unix_micros(F.min(time_col)), unix_micros(F.max(end_col))
    bucket_days = 1
    while True:
        buckets = intervals_df.groupBy(floor(utc_day_number(time_col) / bucket_days))
        if (
            len(ranges := buckets.agg(*bound_exprs).take(MAX_TIME_RANGES + 1))
            <= MAX_TIME_RANGES
        ):
            break
        bucket_days *= 4
    between_sql = "BETWEEN timestamp_micros({}) AND timestamp_micros({})"
    conditions = (
        "IS NULL" if bucket is None else between_sql.format(*bounds)
        for bucket, *bounds in ranges
    )
    return (
        " OR ".join(f"{quoted(time_col)} {condition}" for condition in conditions)
        or "false"
    )
