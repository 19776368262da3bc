"""Size checks for choosing between query plans. They use file sizes and never trigger a job.

The choice of plan does not affect results. Four session settings control it:

``spark.laketier.smallInputBytes``
    Inputs up to this size skip skew detection and pruning, since one task could process them.
``spark.laketier.largeInputBytes``
    Tables above this size justify running extra jobs to avoid shuffling them.
``spark.laketier.hotKeyRows``
    A key with more rows than this is spread over several tasks.
``spark.laketier.pruneRatio``
    A table this many times larger than a batch is pruned to the parts that the batch affects.
"""

from pyspark.sql import DataFrame, SparkSession

SMALL_INPUT_BYTES = "spark.laketier.smallInputBytes"
LARGE_INPUT_BYTES = "spark.laketier.largeInputBytes"
HOT_KEY_ROWS = "spark.laketier.hotKeyRows"
PRUNE_RATIO = "spark.laketier.pruneRatio"
_DEFAULTS = {
    SMALL_INPUT_BYTES: 8 * 2**20,
    LARGE_INPUT_BYTES: 4 * 2**30,
    HOT_KEY_ROWS: 100_000,
    PRUNE_RATIO: 8,
}

_ROW_GROUP_BYTES = 128 * 2**20
_MIN_TASK_BYTES = 64 * 2**10
# Maximum input per sort task, since rows take many times their on-disk size in memory.
_SORT_TASK_BYTES = 16 * 2**20


def get_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def shuffle_partition_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sort_partition_count(df: DataFrame) -> int:
    """Return a sort partition count scaled to input size, at least ``shuffle_partition_count``."""
    return max(
        shuffle_partition_count(df.sparkSession),
        input_bytes(df) // _SORT_TASK_BYTES + 1,
    )


def input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df``. A source of unknown size counts as very large."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_plan_bytes(scans.apply(index)) for index in range(scans.size())
    )


def is_small(df: DataFrame) -> bool:
    return input_bytes(df) <= get_setting(df.sparkSession, SMALL_INPUT_BYTES)


def is_large(df: DataFrame) -> bool:
    return input_bytes(df) > get_setting(df.sparkSession, LARGE_INPUT_BYTES)


def exceeds_prune_ratio(table_df: DataFrame, batch_df: DataFrame) -> bool:
    """Return whether pruning ``table_df`` justifies the extra passes over ``batch_df``."""
    ratio = get_setting(table_df.sparkSession, PRUNE_RATIO)
    return not is_small(table_df) and input_bytes(table_df) > ratio * input_bytes(
        batch_df
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's auto-broadcast join threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return _estimate_plan_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def should_prune(table_df: DataFrame, batch_df: DataFrame) -> bool:
    """Return whether to prune ``table_df`` to reduce the shuffle in a join with ``batch_df``."""
    return exceeds_prune_ratio(table_df, batch_df) and (
        is_large(table_df) or fits_broadcast(batch_df)
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition to spread expensive per-row work across cores. Large inputs need no shuffle."""
    size_bytes = input_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > max(1, size_bytes // _ROW_GROUP_BYTES)
        else df
    )


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
