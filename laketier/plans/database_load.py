"""Incremental load of database tables through the raw, bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, fields
from datetime import datetime, timedelta
from enum import IntEnum, auto
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from laketier.functions.clock import Clock, instant, utc_now
from laketier.functions.columns import all_not_null, struct_of
from laketier.operators.change_feed import (
    change_feed_from_overwrite,
    change_feed_from_upsert,
)
from laketier.operators.dedup import deduplicate_changes, deduplicate_change_log
from laketier.operators.file_listing import RETENTION
from laketier.operators.marks import SOURCE_TABLE
from laketier.operators.merge import source_col, upsert
from laketier.operators.monitoring import FAILED, SUCCESS
from laketier.operators.quality import Rules, passes_rules
from laketier.operators.skew import lookup_join
from laketier.plans.extraction import Extraction
from laketier.plans.maintenance import AUTO_COMPACT_MIN_FILES, OnExpired, maintain_all
from laketier.plans.merging import merge_into
from laketier.sources.control import RUN, ControlTable, RunLog
from laketier.sources.origins import LOAD_COLUMNS, Source
from laketier.sources.scratch import scratch_scope, materialize_if_needed
from laketier.sources.sized import partition_by_key_range
from laketier.sources.table import Batch, Table, Transform

# Writer name that bronze uses to track the last processed raw version.
_RAW_VERSION = "raw_version"
# Writer name that layers and their change feeds use to count published rebuilds.
_REBUILD = "rebuild"


class Stage(IntEnum):
    """The stages of a run, in execution order."""

    RAW = auto()
    MARKS = auto()
    BRONZE = auto()
    SILVER = auto()
    GOLD = auto()
    MAINTENANCE = auto()


BeforeStageHook = Callable[[Stage], None]


@dataclass(frozen=True)
class LayerPaths:
    raw: str
    bronze: str
    silver: str
    gold: str
    control: str
    log: str

    @classmethod
    def under(cls, root: str) -> LayerPaths:
        return cls(*(f"{root}/{layer.name}" for layer in fields(cls)))


@dataclass(frozen=True)
class LoadSpec:
    """Configuration for a database load.

    A record is identified by its source table and ``keys``. Its latest version is chosen by
    ``watermark``, then ``tie_breakers``. Only records that pass ``rules`` are transformed by
    ``refine`` and written to silver. ``summarize`` builds gold from silver. The load stops after
    ``last_stage``. With ``capture_changes``, bronze and silver publish row-level change feeds.
    """

    keys: Sequence[str]
    watermark: str
    tie_breakers: Sequence[str] = ()
    rules: Rules = field(default_factory=dict)
    refine: Transform | None = None
    summarize: Transform | None = None
    lookback: timedelta = timedelta()
    retention: timedelta = RETENTION
    last_stage: Stage = Stage.MAINTENANCE
    capture_changes: bool = False

    def __post_init__(self) -> None:
        for name in (*self.keys, self.watermark, *self.tie_breakers):
            if name.lower() in LOAD_COLUMNS:
                raise ValueError(
                    f"{name} is a column of the load; the source's is source_{name}"
                )


@dataclass
class Run:
    """One attempt of a run. ``expired`` lists files from earlier runs that are no longer needed."""

    number: int
    attempt: int
    started: datetime
    expired: list[str] = field(default_factory=list)


class DatabaseLoad:
    """Incremental load that runs the stages in order, passing only new rows between layers.

    Each stage tracks its progress in its own table. After a failure or kill at any point, calling
    ``run`` again from any process produces the same result as uninterrupted runs.
    Maintenance passes expired paths from earlier runs to ``on_expired``.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: LayerPaths,
        spec: LoadSpec,
        clock: Clock = utc_now,
        on_expired: OnExpired | None = None,
    ):
        self.paths = paths
        self.spec = spec
        self.clock = clock
        self.on_expired = on_expired
        self.raw = Table(spark, paths.raw, clock=clock)
        self.bronze = Table(spark, paths.bronze, clock=clock)
        self.silver = Table(spark, paths.silver, clock=clock)
        self.gold = Table(spark, paths.gold, clock=clock)
        self.control = ControlTable(Table(spark, paths.control, clock=clock))
        self.log = RunLog(Table(spark, paths.log, clock=clock))
        self.feeds = {
            layer: Table(spark, f"{layer.root.path}_changes", clock=clock)
            for layer in (self.bronze, self.silver)
        }
        self._keys = [SOURCE_TABLE, *spec.keys]
        self._order = [spec.watermark, *spec.tie_breakers]
        self.extraction = Extraction(
            self.raw,
            self.control,
            spec.watermark,
            spec.lookback,
            [*spec.keys, *self._order],
        )

    def run(self, source: Source, before_stage: BeforeStageHook | None = None) -> Run:
        """Resume any incomplete run, then load new changes. Failures are logged and re-raised.

        ``before_stage`` is called before each stage and can cancel the run by raising.
        """
        last_attempt = self.log.last_attempt(source.tables())
        self._resume(source, last_attempt, before_stage)
        return self._attempt(
            source, self.extraction.next_run(), last_attempt, before_stage
        )

    def resume(self, source: Source) -> None:
        """Finish and log the last run if it wrote to raw but did not complete."""
        self._resume(source, self.log.last_attempt(source.tables()))

    def changes(self, layer: Table, from_version: int = 1) -> DataFrame:
        """Read the bronze or silver change feed. ``commit_version`` counts runs and rebuilds."""
        return self.feeds[layer].read().where(col("commit_version") >= from_version)

    def rebuild(self) -> None:
        """Rebuild bronze, silver and gold from all runs in raw, using the current spec.

        The source is not read, and raw and the watermarks are unchanged. Safe to rerun.
        With ``capture_changes``, changed rows are published as a separate commit version. In that
        case the last run must have reached silver, and the next run completes an interrupted
        rebuild.
        """
        progress = {
            self.bronze: Batch(_RAW_VERSION, self.raw.version().number),
            self.silver: Batch(RUN, self.raw.last_batch(RUN)),
        }
        if self.spec.capture_changes and not self.silver.has(progress[self.silver]):
            raise ValueError(
                "the last run has not published its changes; resume it first"
            )
        with scratch_scope():
            updates_df = materialize_if_needed(self._offers_of_all_runs())
            bronze_df = deduplicate_change_log(updates_df, self._keys, ["run_no"])
            silver_df = deduplicate_change_log(
                updates_df.where("is_valid"), self._keys, ["run_no"]
            )
            for layer, df in (
                (self.bronze, bronze_df),
                (self.silver, self._refined(silver_df)),
            ):
                batch = None if layer.has(progress[layer]) else progress[layer]
                if self.spec.capture_changes:
                    df = materialize_if_needed(df)
                    batch = self._publish_rebuild(layer, df)
                layer.replace(partition_by_key_range(df, self._keys), batch)
        if self.spec.summarize:
            self.gold.replace(self.spec.summarize(self.silver.read()))

    def _publish_rebuild(self, layer: Table, rebuilt_df: DataFrame) -> Batch:
        """Append the rebuild's changes to the layer's change feed and return the rebuild batch.

        Silver is overwritten last, so a retry reuses the interrupted attempt's batch number.
        """
        batch = Batch(_REBUILD, self.silver.last_batch(_REBUILD) + 1)
        version = lit(self.silver.last_batch(RUN) + batch.number)
        changes_df = change_feed_from_overwrite(layer.read(), rebuilt_df, self._keys)
        self.feeds[layer].append(
            changes_df.withColumn("commit_version", version), batch
        )
        return batch

    def _resume(
        self,
        source: Source,
        last_attempt: Row | None,
        before_stage: BeforeStageHook | None = None,
    ) -> None:
        """Complete an interrupted rebuild or run.

        A killed process logs nothing, so the last one started is determined from the tables.
        """
        if self.spec.capture_changes and self._is_half_rebuilt():
            self.rebuild()
        last_raw_run = self.raw.last_batch(RUN)
        last_successful_run = (
            0
            if last_attempt is None
            else last_attempt.run_no - (last_attempt.status == FAILED)
        )
        if last_raw_run > last_successful_run:
            self._attempt(source, last_raw_run, last_attempt, before_stage)

    def _is_half_rebuilt(self) -> bool:
        return self.feeds[self.bronze].last_batch(_REBUILD) > self.silver.last_batch(
            _REBUILD
        )

    def _attempt(
        self,
        source: Source,
        number: int,
        last_attempt: Row | None,
        before_stage: BeforeStageHook | None,
    ) -> Run:
        is_retry = last_attempt is not None and last_attempt.run_no == number
        run = Run(number, last_attempt.attempt + 1 if is_retry else 1, self.clock())
        stages = {
            Stage.RAW: lambda: self.extraction.land(source, run.number),
            Stage.MARKS: lambda: self.extraction.commit_marks(source, run.number),
            Stage.BRONZE: lambda: self._update_bronze(run),
            Stage.SILVER: lambda: self._update_silver(run),
            Stage.GOLD: lambda: self._refresh_gold(run),
            Stage.MAINTENANCE: lambda: self._maintain(run),
        }

        def log_attempt(status: str) -> None:
            watermarks = self.control.marks(source.tables())
            self.log.append(watermarks, run.number, run.attempt, status, run.started)

        try:
            for stage, run_stage in stages.items():
                if stage > self.spec.last_stage:
                    break
                if before_stage:
                    before_stage(stage)
                run_stage()
        except Exception:
            log_attempt(FAILED)
            raise
        log_attempt(SUCCESS)
        return run

    def _update_bronze(self, run: Run) -> None:
        appended_df = self.raw.read_appended(self.bronze.last_batch(_RAW_VERSION))
        latest_df = deduplicate_changes(appended_df, self._keys, self._order)
        # The lookback window can extract a version that is older than the stored one.
        source_sort_key = struct(
            *(source_col(name).alias(name) for name in self._order)
        )
        self._upsert(
            self.bronze,
            self._stamped(latest_df, instant(run.started)),
            run,
            Batch(_RAW_VERSION, self.raw.version().number),
            update_if=source_sort_key >= struct(*self._order),
        )

    def _update_silver(self, run: Run) -> None:
        last_processed_run = self.silver.last_batch(RUN)
        raw_version = self.raw.version_at(Batch(RUN, last_processed_run))
        bronze_version = self.bronze.version_at(Batch(_RAW_VERSION, raw_version.number))
        recent_df = self.bronze.read_written_after(bronze_version)
        valid_df = recent_df.where(
            (col("run_no") > last_processed_run) & col("is_valid")
        )
        self._upsert(self.silver, self._refined(valid_df), run, Batch(RUN, run.number))

    def _upsert(
        self,
        layer: Table,
        source_df: DataFrame,
        run: Run,
        batch: Batch,
        update_if: Column | None = None,
    ) -> None:
        """Upsert ``source_df`` into the layer, unless the batch is already committed.

        The change feed is written first, while the layer still holds the pre-merge rows.
        """
        if layer.has(batch):
            return
        with scratch_scope():
            if self.spec.capture_changes:
                source_df = materialize_if_needed(source_df)
                target_df = layer.read() if layer.exists() else source_df.limit(0)
                changes_df = change_feed_from_upsert(
                    target_df, source_df, self._keys, update_if
                )
                version = lit(run.number + layer.last_batch(_REBUILD))
                versioned_df = changes_df.withColumn("commit_version", version)
                self.feeds[layer].append(versioned_df, Batch(RUN, run.number))
            merge_fn = partial(
                upsert, keys=self._keys, evolve=True, update_if=update_if
            )
            merge_into(layer, source_df, self._keys, merge_fn, batch)

    def _stamped(self, raw_df: DataFrame, ingested_at: Column) -> DataFrame:
        audit_cols = {
            "ingestion_timestamp": ingested_at,
            "is_valid": passes_rules(self.spec.rules),
        }
        return raw_df.drop("start_mark").withColumns(audit_cols)

    def _refined(self, valid_df: DataFrame) -> DataFrame:
        df = valid_df.drop("is_valid")
        return self.spec.refine(df) if self.spec.refine else df

    def _offers_of_all_runs(self) -> DataFrame:
        """Return the rows each run upserted into bronze, with that run's ingestion timestamp."""
        updates_df = deduplicate_change_log(
            self.raw.read(), [*self._keys, "run_no"], self._order
        )
        if self.spec.lookback:
            # Each key has at most one row per run here, so window partitions stay small.
            has_key = all_not_null(self._keys)
            sort_key = struct_of(self._order)
            running_max = F.max(sort_key).over(
                Window.partitionBy(*self._keys).orderBy("run_no")
            )
            keyed_df = updates_df.where(has_key).withColumn(
                "_is_taken", sort_key == running_max
            )
            updates_df = (
                keyed_df.where("_is_taken")
                .drop("_is_taken")
                .unionByName(updates_df.where(~has_key))
            )
        now = instant(self.clock())
        if not self.log.table.exists():
            return self._stamped(updates_df, now)
        attempts_by_run = self.log.table.read().groupBy(SOURCE_TABLE, "run_no")
        run_times_df = attempts_by_run.agg(
            F.max("run_time").alias("ingestion_timestamp")
        )
        joined_df = lookup_join(updates_df, run_times_df, [SOURCE_TABLE, "run_no"])
        return self._stamped(joined_df, coalesce("ingestion_timestamp", now))

    def _refresh_gold(self, run: Run) -> None:
        if self.spec.summarize:
            self.gold.replace(
                self.spec.summarize(self.silver.read()), Batch(RUN, run.number)
            )

    def _maintain(self, run: Run) -> None:
        mutable_tables = (self.bronze, self.silver, self.gold, self.control.table)
        append_tables = (self.raw, self.log.table, *self.feeds.values())
        for tables, min_files in (
            (mutable_tables, 2),
            (append_tables, AUTO_COMPACT_MIN_FILES),
        ):
            run.expired += maintain_all(
                tables, self.spec.retention, self.on_expired, min_files
            )
