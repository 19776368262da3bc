"""Load landed files into an SCD Type 2 dimension, creating a version for every incoming row."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.streaming import StreamingQuery

from laketier.functions.clock import Clock, utc_now
from laketier.operators import history
from laketier.operators.file_listing import RETENTION
from laketier.operators.history import DimensionSpec
from laketier.plans.history_table import HistoryTable
from laketier.plans.maintenance import OnExpired, maintain_all
from laketier.sources.scratch import materialize_if_needed
from laketier.sources.table import Batch, Table
from laketier.streaming.feed import Handler
from laketier.streaming.handlers import with_compaction
from laketier.streaming.ingest import IngestSource, SchemaDriftPolicy
from laketier.streaming.landing import FILE_ORDER

CUSTOMER_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("name", StringType()),
        StructField("email", StringType()),
        StructField("address", StringType()),
        StructField("status", StringType()),
        StructField("load_date", TimestampType()),
    ]
)
CUSTOMERS = DimensionSpec(keys=("customer_id",))


class DimensionLoad:
    """SCD Type 2 load storing ``history``, ``malformed`` input and checkpoints under ``target``.

    A version is valid from its row's arrival time until the next row for that key arrives. Multiple
    feeds can load one dimension sequentially, in any order. ``arrival_order`` must start with the
    arrival time and uniquely identify a row, as the surrogate key is derived from it.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        dimension: DimensionSpec = CUSTOMERS,
        arrival_order: Sequence[str] = FILE_ORDER,
        retention: timedelta = RETENTION,
        clock: Clock = utc_now,
        on_expired: OnExpired | None = None,
    ):
        self.target = target
        self.dimension = dimension
        self.arrival_order = arrival_order
        self.retention = retention
        self.on_expired = on_expired
        self.history = HistoryTable(spark, f"{target}/history", dimension, clock)
        self.malformed = Table(spark, f"{target}/malformed", clock=clock)

    def run(
        self,
        source: IngestSource,
        feed: str = "files",
        after_merge: Callable[[Batch], None] | None = None,
    ) -> list[str]:
        """Process all available files, compact, and stop. Versions are tagged with ``feed``.

        ``after_merge`` is called after each batch is committed, before it is checkpointed.
        Expired paths from earlier runs are passed to ``on_expired`` and returned.
        """
        source.drain(
            self._handler(feed, after_merge), self._checkpoint(feed), self.malformed
        )
        return maintain_all(
            [self.history, self.malformed], self.retention, self.on_expired
        )

    def start(
        self, source: IngestSource, every: timedelta, feed: str = "files"
    ) -> StreamingQuery:
        """Like ``run``, but poll for new files until the returned query is stopped."""
        return source.start(
            self._handler(feed), self._checkpoint(feed), every, self.malformed
        )

    def merge(self, batch_df: DataFrame, batch: Batch) -> None:
        """Merge a batch into the history table, unless it is already committed."""
        if self.history.has(batch):
            return
        dimension = self.dimension
        order_by = self.arrival_order
        versions_df = history.create_versions(
            batch_df, dimension, col(order_by[0]), batch.number, order_by
        )
        versions_df = materialize_if_needed(versions_df)
        if not self.history.exists():
            initial_df = history.build_history_from_versions(
                versions_df, dimension, order_by, batch.number
            )
            self.history.replace(initial_df, batch)
            return
        min_times_df = history.get_earliest_times(
            versions_df, dimension.keys, dimension.start
        )

        def merge_versions(target_df: DataFrame) -> DataFrame:
            return history.merge_versions_into_history(
                target_df, versions_df, min_times_df, dimension, order_by, batch.number
            )

        self.history.update(
            merge_versions,
            lambda df: history.get_affected_versions(df, min_times_df, dimension),
            batch,
        )

    def _handler(
        self, feed: str, after_merge: Callable[[Batch], None] | None = None
    ) -> Handler:
        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            self.merge(batch_df.withColumn("feed", lit(feed)), batch)
            if after_merge:
                after_merge(batch)

        return with_compaction(self.history, process_batch)

    def _checkpoint(self, feed: str) -> str:
        return f"{self.target}/checkpoints/{feed}"


def load_dimension(
    spark: SparkSession,
    source: str,
    target: str,
    file_format: str = "parquet",
    *,
    schema: StructType = CUSTOMER_SCHEMA,
    dimension: DimensionSpec = CUSTOMERS,
    arrival_order: Sequence[str] = FILE_ORDER,
    on_drift: SchemaDriftPolicy = SchemaDriftPolicy.RESCUE,
    on_expired: OnExpired | None = None,
) -> Table:
    """Load files from ``source`` into a dimension (customers by default) and return its history."""
    load = DimensionLoad(spark, target, dimension, arrival_order, on_expired=on_expired)
    load.run(
        IngestSource.from_folder(spark, source, file_format, schema, on_drift),
        file_format,
    )
    return load.history
