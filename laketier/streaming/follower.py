"""Consume a table's appends as a stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from laketier.sources.files import Location
from laketier.sources.scratch import scratch_scope
from laketier.sources.table import Batch, Table
from laketier.streaming import landing
from laketier.streaming.feed import Feed, Handler


class AppendConsumer:
    """Delivers each append of ``table`` to a handler once. Updates and compactions emit no rows.

    An append is never split across micro-batches, so rows appended together are processed
    together. A consumer that has fallen behind the table's retention raises ``LookupError``
    instead of skipping the missed rows, until it is resynchronized.
    """

    def __init__(self, table: Table, checkpoint: str):
        self.table = table
        self.checkpoint = checkpoint
        self._positions = Location(table.spark, checkpoint) / "positions"
        self._snapshots = Location(table.spark, checkpoint) / "snapshots"

    def drain(self, handler: Handler) -> None:
        """Process all appends since the last checkpoint, then stop."""
        self._feed().drain(self._in_whole_appends(handler), self.checkpoint)

    def start(self, handler: Handler, every: timedelta) -> StreamingQuery:
        """Start a query that processes new appends at the given interval until it is stopped."""
        return self._feed().start(
            self._in_whole_appends(handler), self.checkpoint, every
        )

    def resynchronize(self, handler: Handler) -> None:
        """Deliver a full snapshot of the table, after which only later appends are consumed.

        The handler must skip rows it has already processed, as ``deduplicating_handler`` does.
        The consumer must not be running. Safe to retry if interrupted.
        """
        version = self.table.version()
        batch = Batch(f"snapshot of {version.table_id}", version.number)
        with scratch_scope():
            handler(self.table.read(version.number), batch)
        (self._snapshots / str(version.number)).make_folder()

    def _feed(self) -> Feed:
        last_batch = max(map(int, self._positions.names()), default=-1)
        self.table.require_appends(self._position(last_batch))
        return Feed(self.table.append_numbers(landing.FILES_PER_BATCH))

    def _in_whole_appends(self, handler: Handler) -> Handler:
        def process_batch(versions_df: DataFrame, batch: Batch) -> None:
            # Safe to collect: at most FILES_PER_BATCH version numbers.
            version_numbers = [number for (number,) in versions_df.collect()]
            after_version = self._position(batch.number - 1)
            until_version = max([after_version, *version_numbers])
            handler(self.table.read_appended(after_version, until_version), batch)
            (self._positions / str(batch.number) / str(until_version)).make_folder()

        return process_batch

    def _position(self, batch_number: int) -> int:
        """Return the last version processed by a snapshot or by batches up to this one, or 0."""
        positions = (self._positions / str(batch_number)).names()
        positions = positions or (self._positions / str(batch_number - 1)).names()
        return max(map(int, [*positions, *self._snapshots.names()]), default=0)
