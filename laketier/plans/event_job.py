"""Event pipeline: ingest to bronze, deduplicate to silver, build gold history and daily counts."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from laketier.functions.clock import Clock, utc_now
from laketier.functions.columns import all_not_null, is_true
from laketier.operators import history
from laketier.operators.aggregates import count_daily_events
from laketier.operators.dedup import first_per_key
from laketier.operators.file_listing import RETENTION
from laketier.operators.history import DimensionSpec
from laketier.operators.skew import semi_join
from laketier.plans.history_table import HistoryTable
from laketier.plans.maintenance import OnExpired, maintain_all
from laketier.sources.parquet import HIGH_COMPRESSION_CODEC
from laketier.sources.scratch import scratch_scope, materialize_if_needed
from laketier.sources.table import Batch, Table
from laketier.streaming.feed import (
    LIVE_TRIGGER_INTERVAL,
    Handler,
    wait_for_next_trigger,
)
from laketier.streaming.follower import AppendConsumer
from laketier.streaming.handlers import with_compaction, deduplicating_handler
from laketier.streaming.ingest import IngestSource, SchemaDriftPolicy
from laketier.streaming.landing import ARRIVAL_ORDER

# Writer name that the history table uses to track the last processed silver version.
_SILVER_VERSION = "silver_version"


@dataclass(frozen=True)
class EventSpec:
    """Column configuration for an event job.

    Rows with the same ``sender_key`` and ``time`` are duplicates. A new history version is created
    whenever an event changes the ``tracked`` columns of its ``dimension`` key, and includes that
    event's ``carried`` columns. ``on_drift`` handles fields that are not in the initial schema.
    """

    sender_key: Sequence[str] = ("primary_key",)
    time: str = "event_timestamp"
    dimension: DimensionSpec = DimensionSpec(
        keys=("id",), start="start_date", end="end_date"
    )
    tracked: Sequence[str] = ("hash",)
    carried: Sequence[str] = ("name",)
    on_drift: SchemaDriftPolicy = SchemaDriftPolicy.RESCUE
    retention: timedelta = RETENTION

    @property
    def identity(self) -> list[str]:
        return [*self.sender_key, self.time]

    @property
    def event_order(self) -> list[str]:
        return [self.time, "row_id", "source_file"]


class EventJob:
    """Four-task pipeline that loads Parquet files from ``landing_path`` into tables in ``target``.

    Each task resumes from its saved progress, so it can be scheduled independently, rerun or
    retried. Tasks are no-ops until the first file arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_path: str,
        target: str,
        spec: EventSpec = EventSpec(),
        clock: Clock = utc_now,
        on_expired: OnExpired | None = None,
    ):
        self.spark = spark
        self.landing = landing_path
        self.spec = spec
        self.on_expired = on_expired
        self.bronze = Table(
            spark, f"{target}/bronze", clock=clock, codec=HIGH_COMPRESSION_CODEC
        )
        self.silver = Table(
            spark,
            f"{target}/silver",
            clock=clock,
            sorted_by=[spec.time],
            codec=HIGH_COMPRESSION_CODEC,
        )
        self.history = HistoryTable(
            spark, f"{target}/history", spec.dimension, clock, HIGH_COMPRESSION_CODEC
        )
        self.summary = Table(spark, f"{target}/daily_summary", clock=clock)
        self.unreadable = Table(spark, f"{target}/unreadable", clock=clock)
        self._checkpoint = f"{target}/checkpoints/bronze"
        self._bronze_follower = AppendConsumer(
            self.bronze, f"{target}/checkpoints/silver"
        )

    def run(self) -> list[str]:
        """Run the tasks in order. If one fails, the error propagates and the rest are skipped.

        Once all layers are up to date, they are compacted. Expired paths from earlier runs are
        then passed to ``on_expired`` and returned.
        """
        self.ingest()
        self.deduplicate()
        self.update_history()
        self.publish_summary()
        tables = self.bronze, self.silver, self.history, self.summary, self.unreadable
        return maintain_all(tables, self.spec.retention, self.on_expired)

    def ingest(self) -> None:
        """Append rows from new files to bronze, each with its ``source_file``.

        The schema is inferred from the first files. Corrupt files are recorded in ``unreadable``.
        """
        self._intake().drain(self._append_to_bronze, self._checkpoint, self.unreadable)

    def deduplicate(self) -> None:
        """Append the first occurrence of each new bronze event to silver."""
        if self.bronze.exists():
            self._bronze_follower.drain(self._first_arrivals())

    def resynchronize(self) -> None:
        """Deduplicate all of bronze. Use when appends expired before silver consumed them."""
        if self.bronze.exists():
            self._bronze_follower.resynchronize(self._first_arrivals())

    def update_history(self) -> None:
        """Merge new silver events into the history, applying late events in event-time order."""
        if not self.silver.exists():
            return
        spec = self.spec
        batch = Batch(_SILVER_VERSION, self.silver.last_append())
        if not self.history.exists():
            changes_df = self._log(self.silver.read())
            order_by = spec.event_order
            history_df = history.build_scd2_history(
                changes_df, spec.dimension, order_by, spec.tracked
            )
            self.history.replace(history_df, batch)
        elif not self.history.has(batch):
            self._extend_history(self.history.last_batch(_SILVER_VERSION), batch)

    def publish_summary(self) -> None:
        """Overwrite the summary table with daily counts of current versions."""
        if self.history.exists():
            self.summary.replace(current_counts(self.history.read(), self.spec))

    @contextmanager
    def live(
        self, every: timedelta = LIVE_TRIGGER_INTERVAL
    ) -> Iterator[Callable[[], None]]:
        """Run the ingestion and deduplication streams concurrently until the context exits.

        Yields a function that blocks until all files landed so far have reached silver.
        The streams share their checkpoints with the scheduled tasks, so the modes can alternate.
        """
        ingest = with_compaction(self.bronze, self._append_to_bronze)
        deduplicate = with_compaction(self.silver, self._first_arrivals())
        with ExitStack() as stack:
            ingest_query = self._intake().start(
                ingest, self._checkpoint, every, self.unreadable
            )
            stack.callback(ingest_query.stop)
            dedup_query = self._bronze_follower.start(deduplicate, every)
            stack.callback(dedup_query.stop)

            def wait_until_caught_up() -> None:
                wait_for_next_trigger(ingest_query)
                wait_for_next_trigger(dedup_query)

            yield wait_until_caught_up

    def withdraw(self, is_invalid: Column) -> None:
        """Retract rows matching ``is_invalid`` from all tables, as if they were never ingested.

        If an event's first occurrence is retracted, its next duplicate replaces it. Bronze is
        updated last, so an interrupted retraction is safe to retry.
        """
        # Appends remain readable by consumers, so process any pending ones with invalid rows now.
        self.deduplicate()
        if self.history.exists():
            self.update_history()
        is_valid = ~is_true(is_invalid)
        dedup_keys = self.spec.identity
        retracted_df = self.silver.read().where(is_invalid)
        with scratch_scope():
            duplicates_df = semi_join(
                self.bronze.read().where(is_valid), retracted_df, dedup_keys, True
            )
            replacements_df = materialize_if_needed(
                first_per_key(duplicates_df, dedup_keys, ARRIVAL_ORDER)
            )

            def apply_retraction(silver_df: DataFrame) -> DataFrame:
                return silver_df.where(is_valid).unionByName(replacements_df)

            if self.history.exists():
                min_times_df = self._earliest_times(
                    retracted_df.unionByName(replacements_df)
                )
                self._splice(
                    self._log(apply_retraction(self.silver.read())),
                    min_times_df,
                    self._reached(min_times_df),
                )
                self.publish_summary()
            self.silver.update(apply_retraction, lambda df: df.where(is_invalid))
        self.bronze.update(
            lambda df: df.where(is_valid), lambda df: df.where(is_invalid)
        )

    def _intake(self) -> IngestSource:
        return IngestSource.from_folder(
            self.spark, self.landing, "parquet", on_drift=self.spec.on_drift
        )

    def _append_to_bronze(self, batch_df: DataFrame, batch: Batch) -> None:
        # Until a readable file arrives, batches are empty and lack the event schema.
        if self.spec.time in batch_df.columns or not batch_df.isEmpty():
            self.bronze.append(batch_df, batch)

    def _first_arrivals(self) -> Handler:
        return deduplicating_handler(
            self.silver, self.spec.identity, self.spec.time, ARRIVAL_ORDER
        )

    def _log(self, events_df: DataFrame) -> DataFrame:
        """Select the history columns from events with non-null dimension keys and event time."""
        spec, keys = self.spec, self.spec.dimension.keys
        valid_df = events_df.where(all_not_null([*keys, spec.time]))
        return valid_df.select(*keys, *spec.event_order, *spec.tracked, *spec.carried)

    def _extend_history(self, after_version: int, batch: Batch) -> None:
        """Replay silver appends after a version, reading older events only around late arrivals."""
        keys = self.spec.dimension.keys
        order_by = self.spec.event_order
        new_df = self._log(self.silver.read_appended(after_version))
        previous_df = self._log(self.silver.read_at_least(after_version))
        with scratch_scope():
            min_times_df = self._earliest_times(new_df)
            affected_df = self._reached(min_times_df)
            changes_df = history.replay_log(
                affected_df, new_df, previous_df, keys, order_by
            )
            self._splice(changes_df, min_times_df, affected_df, batch)

    def _earliest_times(self, events_df: DataFrame) -> DataFrame:
        return history.get_earliest_times(
            self._log(events_df), self.spec.dimension.keys, self.spec.time
        )

    def _reached(self, min_times_df: DataFrame) -> DataFrame:
        history_df = self.history.read_with_files()
        return materialize_if_needed(
            history.get_affected_versions(history_df, min_times_df, self.spec.dimension)
        )

    def _splice(
        self,
        changes_df: DataFrame,
        min_times_df: DataFrame,
        affected_df: DataFrame,
        batch: Batch | None = None,
    ) -> None:
        """Rebuild the affected versions from the change log, rewriting only their files."""
        spec = self.spec

        def merge_changes(target_df: DataFrame) -> DataFrame:
            return history.merge_changes_into_history(
                target_df,
                changes_df,
                min_times_df,
                spec.dimension,
                spec.event_order,
                spec.tracked,
                affected_df,
            )

        self.history.update(merge_changes, lambda _: affected_df, batch)


def current_counts(history_df: DataFrame, spec: EventSpec = EventSpec()) -> DataFrame:
    """Count current versions by the date of the event that created them."""
    return count_daily_events(history_df.where(col(spec.dimension.current)), spec.time)
