"""Daily event aggregates, updated incrementally from each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from laketier.operators import sketches
from laketier.operators.aggregates import sum_partial_aggregates, count_daily_events
from laketier.plans.event_job import EventSpec
from laketier.plans.merging import merge_aggregates_into
from laketier.sources.scratch import scratch_scope, materialize_if_needed
from laketier.sources.table import Batch, Table
from laketier.streaming.handlers import deduplicating_handler

_DATE = ["event_date"]


class DailyEventCounts:
    """Exact counts of distinct events per date, updated whenever late events arrive.

    Each date has its own file in ``summary``, and a batch rewrites only the affected dates.
    """

    def __init__(self, spark: SparkSession, path: str, spec: EventSpec = EventSpec()):
        self.spec = spec
        self.seen = Table(spark, f"{path}/seen")
        self.summary = Table(spark, f"{path}/summary", split_by="event_date")

    def add(self, events_df: DataFrame, batch: Batch) -> None:
        """Add a batch to the daily counts. Duplicate events and replayed batches are ignored."""
        dedup_keys = self.spec.identity
        time_col = self.spec.time
        with scratch_scope():
            append_unseen = deduplicating_handler(
                self.seen, dedup_keys, time_col, order=dedup_keys
            )
            append_unseen(events_df.select(*dedup_keys), batch)
            counts_df = materialize_if_needed(
                count_daily_events(self.seen.read_last_appended(), time_col)
            )
            merge_aggregates_into(
                self.summary,
                counts_df,
                _DATE,
                lambda df: sum_partial_aggregates(df, _DATE),
                batch,
            )


class DailyDistinctKeys:
    """Approximate distinct key counts per date, backed by one fixed-size sketch per date."""

    def __init__(self, spark: SparkSession, path: str, time: str, key: str):
        self.time = time
        self.key = key
        self.table = Table(spark, path)

    def add(self, events_df: DataFrame, batch: Batch) -> None:
        """Merge a batch into the stored sketches. Replayed batches are ignored."""
        sketches_df = sketches.daily_sketches(events_df, self.time, self.key)
        combine_fn = partial(sketches.merge_sketches, keys=_DATE)
        merge_aggregates_into(self.table, sketches_df, _DATE, combine_fn, batch)

    def estimates(self, days: int) -> DataFrame:
        """Return each date's ``row_count`` and approximate distinct key counts.

        ``on_date`` covers that date, and ``in_window`` covers a rolling window of ``days`` days.
        """
        return sketches.rolling_distinct_estimates(self.table.read(), days)
