"""Run a stream in micro-batches with checkpointed progress."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from laketier.functions.clock import utc_now
from laketier.sources.files import Location
from laketier.sources.scratch import scratch_folder, scratch_scope
from laketier.sources.table import Batch, Transform

# Processes one micro-batch. Spark replays uncommitted batches, so a handler must pass the Batch to
# every table it writes to stay idempotent. ``Table.append`` can be used directly as a handler.
Handler = Callable[[DataFrame, Batch], None]

# Default trigger interval for long-running streams.
LIVE_TRIGGER_INTERVAL = timedelta(seconds=10)
_POLL_SECONDS = 0.1


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame and the transforms applied to each of its micro-batches."""

    stream: DataFrame
    steps: tuple[Transform, ...] = ()

    def map(self, step: Transform) -> Feed:
        """Add a transform step. It receives a batch DataFrame, so any batch operation is allowed."""
        return Feed(self.stream, (*self.steps, step))

    def drain(self, handler: Handler, checkpoint: str) -> None:
        """Process all input available since the last checkpoint, then stop.

        An exception from a step or the handler is re-raised unwrapped.
        """
        failures: list[Exception] = []
        query = (
            self._writer(handler, checkpoint, failures)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if failures:
                raise failures[0] from None
            raise
        finally:
            query.stop()

    def preview(self, callback: Callable[[DataFrame], None], checkpoint: str) -> None:
        """Pass each pending micro-batch to ``callback`` without advancing the checkpoint."""
        spark = self.stream.sparkSession
        with scratch_scope():
            checkpoint_copy = Location(spark, scratch_folder(spark, "preview"))
            if Location(spark, checkpoint).exists():
                Location(spark, checkpoint).copy_to(checkpoint_copy)
            self.drain(lambda df, _: callback(df), checkpoint_copy.path)

    def start(
        self, handler: Handler, checkpoint: str, every: timedelta
    ) -> StreamingQuery:
        """Start a query that processes new input at the given interval until it is stopped."""
        interval = f"{every // timedelta(milliseconds=1)} milliseconds"
        return (
            self._writer(handler, checkpoint, [])
            .trigger(processingTime=interval)
            .start()
        )

    def _writer(
        self, handler: Handler, checkpoint: str, failures: list[Exception]
    ) -> DataStreamWriter:
        def process_batch(df: DataFrame, batch_number: int) -> None:
            # Batch numbers restart with a new checkpoint, which also gets a new query ID.
            query_id = df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            try:
                with scratch_scope():
                    for step in self.steps:
                        df = step(df)
                    handler(df, Batch(query_id or checkpoint, batch_number))
            except Exception as error:
                failures.append(error)
                raise

        return self.stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint
        )


def wait_for_next_trigger(query: StreamingQuery) -> None:
    """Block until a running query completes a trigger that started after this call."""
    called_at = utc_now()
    while (
        not (progress := query.lastProgress)
        or datetime.fromisoformat(progress.timestamp) < called_at
    ):
        if not query.isActive:
            raise query.exception() or RuntimeError("the stream has been stopped")
        time.sleep(_POLL_SECONDS)
