"""A keyed table with a change data feed, and incremental refresh of a gold aggregate from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from laketier.operators.aggregates import MeasureSummary
from laketier.operators.change_feed import DELETE, PREIMAGE, change_feed_from_changes
from laketier.plans.merging import apply_changes_into
from laketier.sources.scratch import scratch_scope, materialize_if_needed
from laketier.sources.table import Batch, Table

# Writer name under which a table records the last commit version applied to it.
_COMMIT_VERSION = "commit_version"


class TrackedTable:
    """Stores the current ``values`` per key in ``rows`` and each commit's changes in ``feed``.

    Commits are written to the feed first and applied from there, which keeps the two consistent.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]
    ):
        self.keys = keys
        self.values = values
        self.rows = Table(spark, f"{path}/rows")
        self.feed = Table(spark, f"{path}/feed")

    def commit(self, changes_df: DataFrame) -> int:
        """Commit ``get_latest_changes`` output as the next version and return the version number."""
        self._apply_feed()
        version = self.feed.version().number + 1
        with scratch_scope():
            changes_df = materialize_if_needed(changes_df)
            current_df = self.rows.read() if self.rows.exists() else changes_df.limit(0)
            feed_df = change_feed_from_changes(
                current_df, changes_df, self.keys, self.values
            )
            self.feed.append(feed_df.select(lit(version).alias("commit_version"), "*"))
        self._apply_feed()
        return version

    def changes(self, from_version: int = 1) -> DataFrame:
        """Return the change feed starting at ``from_version``, without scanning earlier versions."""
        return self.feed.read_appended(from_version - 1)

    def refresh_summary(self, gold: Table, summary: MeasureSummary) -> None:
        """Incrementally refresh ``gold`` to the latest version from its unprocessed changes."""
        current_df = gold.read() if gold.exists() else None
        refreshed_df = summary.refreshed(
            current_df, self.changes(gold.last_batch(_COMMIT_VERSION) + 1)
        )
        gold.replace(refreshed_df, Batch(_COMMIT_VERSION, self.feed.version().number))

    def _apply_feed(self) -> None:
        """Apply the latest commit to ``rows`` if it has not been applied yet."""
        version = self.feed.version().number
        if version > self.rows.last_batch(_COMMIT_VERSION):
            change_type = col("change_type")
            feed_df = self.changes(version).where(change_type != PREIMAGE)
            is_delete = (change_type == DELETE).alias("is_delete")
            changes_df = feed_df.select(*self.keys, *self.values, is_delete)
            apply_changes_into(
                self.rows, changes_df, self.keys, Batch(_COMMIT_VERSION, version)
            )
