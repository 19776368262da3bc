"""Audit watermark-based incremental extraction against a source's full change log.

These audits need no persisted layers. A run's high-water mark is the latest change time visible
to any earlier run, so one aggregation over the log determines which rows are extracted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    explode,
    greatest,
    isnull,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from laketier.functions.clock import instant, period_number
from laketier.functions.columns import all_not_null, is_true, order_keys_strings_last
from laketier.operators.marks import INITIAL_WATERMARK, SOURCE_TABLE
from laketier.operators.quality import Rules, passes_rules
from laketier.operators.skew import lookup_join
from laketier.sources.scratch import materialize_if_needed


@dataclass(frozen=True)
class LoadAudit:
    """An audit of one run per cutoff, seeing the changes committed before it, plus a final run."""

    cutoffs: Sequence[datetime]
    keys: Sequence[str] = ("id",)
    watermark: str = "last_updated"
    committed: str = "committed_at"
    change_id: str = "change_id"

    def trace(self, log: DataFrame) -> DataFrame:
        """Add the first ``run_no`` that sees a row, that run's ``mark``, and ``is_extracted``."""
        with_run_no = log.withColumn(
            "run_no", period_number(self.committed, self.cutoffs)
        )
        max_per_run = with_run_no.groupBy(SOURCE_TABLE, "run_no").agg(
            F.max(self.watermark).alias("newest")
        )
        prior_runs_window = (
            Window.partitionBy(SOURCE_TABLE)
            .orderBy("run_no")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        watermark = greatest(
            F.max("newest").over(prior_runs_window), instant(INITIAL_WATERMARK)
        )
        watermarks = materialize_if_needed(
            max_per_run.select(SOURCE_TABLE, "run_no", watermark.alias("mark"))
        )
        with_watermark = lookup_join(with_run_no, watermarks, [SOURCE_TABLE, "run_no"])
        return with_watermark.withColumn(
            "is_extracted", is_true(col(self.watermark) > col("mark"))
        )

    def missed_rows(self, log: DataFrame) -> DataFrame:
        """Return the rows that no run extracts, with the ``reason``."""
        reason = (
            when(isnull(self.watermark), "null_timestamp")
            .when(col(self.watermark) == col("mark"), "on_mark")
            .otherwise("before_mark")
        )
        missed = self.trace(log).where(~col("is_extracted"))
        return missed.drop("is_extracted").withColumn("reason", reason)

    def reconcile(self, log: DataFrame, deletes: DataFrame) -> DataFrame:
        """Return the keys whose latest extracted row differs from the source, with a ``finding``."""
        keys = [SOURCE_TABLE, *self.keys]
        extracted = when(col("is_extracted"), struct(self.watermark, self.change_id))
        versions = self.trace(log).select(
            *keys,
            extracted.alias("loaded"),
            struct(self.committed, self.change_id).alias("last")
        )
        tombstones = deletes.select(*keys, col(self.committed).alias("deleted_at"))
        latest_change = F.max("last")
        is_deleted = is_true(F.max("deleted_at") >= latest_change[self.committed])
        finding = (
            when(isnull("loaded_change_id"), "missing")
            .when(isnull("true_change_id"), "deleted_at_source")
            .otherwise("outdated")
        )
        return (
            versions.unionByName(tombstones, allowMissingColumns=True)
            .where(all_not_null(keys))
            .groupBy(*order_keys_strings_last(log, keys))
            .agg(
                F.max("loaded")[self.change_id].alias("loaded_change_id"),
                when(~is_deleted, latest_change[self.change_id]).alias(
                    "true_change_id"
                ),
            )
            .where(~equal_null("loaded_change_id", "true_change_id"))
            .select(
                *keys, finding.alias("finding"), "loaded_change_id", "true_change_id"
            )
        )

    def row_accounting(self, log: DataFrame, rules: Rules) -> DataFrame:
        """Count extracted rows per table and run, broken down by outcome in the silver load."""
        keys = [SOURCE_TABLE, *self.keys]
        extracted = (
            self.trace(log)
            .where("is_extracted")
            .withColumn("is_valid", passes_rules(rules))
        )
        has_key = all_not_null(keys)
        latest_is_valid = max_by("is_valid", struct(self.watermark, self.change_id))
        # After the aggregation a key has one row per run, so each window partition is small.
        key_window = Window.partitionBy(*order_keys_strings_last(log, keys))
        first_valid_run = F.min(when(col("is_valid"), col("run_no"))).over(key_window)
        keyed_rows = (
            extracted.where(has_key)
            .groupBy(*order_keys_strings_last(log, keys), "run_no")
            .agg(latest_is_valid.alias("is_valid"), count("*").alias("rows"))
            .withColumn("is_new", col("run_no") == first_valid_run)
        )
        null_key_rows = extracted.where(~has_key).withColumns(
            {"rows": lit(1), "is_new": lit(True)}
        )
        is_valid = col("is_valid")
        is_new = col("is_new")
        counts = (
            keyed_rows.unionByName(null_key_rows.select(*keyed_rows.columns))
            .groupBy(SOURCE_TABLE, "run_no")
            .agg(
                F.sum("rows").alias("extracted_rows"),
                F.sum(col("rows") - 1).alias("superseded_rows"),
                count_if(~is_valid).alias("invalid_rows"),
                count_if(is_valid & is_new).alias("inserted_rows"),
                count_if(is_valid & ~is_new).alias("updated_rows"),
            )
        )
        run_numbers = explode(sequence(lit(1), lit(len(self.cutoffs) + 1)))
        all_runs = log.select(SOURCE_TABLE).distinct().withColumn("run_no", run_numbers)
        return all_runs.join(counts, [SOURCE_TABLE, "run_no"], "left").fillna(0)
