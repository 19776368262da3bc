"""Permanently erase data subjects from a table, including all its previous versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, when

from laketier.operators.skew import sparse_lookup_join, semi_join
from laketier.plans.maintenance import OnExpired
from laketier.sources.scratch import materialize
from laketier.sources.table import Table


def erase(
    table: Table,
    column: str,
    subjects_df: DataFrame,
    on_expired: OnExpired,
    unlink: bool = False,
) -> DataFrame:
    """Delete rows whose ``column`` is in ``subjects_df``, or with ``unlink``, set it to null.

    All previous versions expire immediately, regardless of retention, and their paths are passed to
    ``on_expired``. Downstream consumers must have caught up first. Returns an audit report with one
    row per distinct ``subject``: its ``rows_erased`` and the ``rows_left`` in any remaining file.
    """
    subjects_df = materialize(subjects_df.toDF(column).dropna().distinct())

    def count_rows_per_subject(df: DataFrame, count_col: str) -> DataFrame:
        matched_df = semi_join(df.select(column), subjects_df, [column])
        return materialize(matched_df.groupBy(column).agg(count("*").alias(count_col)))

    def remove_subjects(df: DataFrame) -> DataFrame:
        if not unlink:
            return sparse_lookup_join(df, subjects_df, [column], "left_anti")
        flagged_df = sparse_lookup_join(
            df, subjects_df.withColumn("_is_subject", lit(True)), [column]
        )
        redacted_value = when(isnull("_is_subject"), col(column))
        return flagged_df.withColumn(column, redacted_value).drop("_is_subject")

    erased_df = count_rows_per_subject(table.read(), "rows_erased")
    if not erased_df.isEmpty():
        table.update(remove_subjects, lambda df: semi_join(df, subjects_df, [column]))
    for path in table.unfinished() + table.expire_before(table.version()):
        on_expired(path)
    remaining_df = count_rows_per_subject(table.read_everything(), "rows_left")
    report_df = subjects_df.join(erased_df, column, "left").join(
        remaining_df, column, "left"
    )
    return report_df.fillna(0, ["rows_erased", "rows_left"]).withColumnRenamed(
        column, "subject"
    )
