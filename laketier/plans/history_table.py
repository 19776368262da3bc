"""SCD Type 2 dimension table and its batch merge operations."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from laketier.functions.clock import Clock, utc_now
from laketier.functions.shapes import create_empty_df
from laketier.operators import history
from laketier.operators.history import DimensionSpec
from laketier.plans.merging import Merge, merge_into
from laketier.sources.table import Batch, Table


class HistoryTable(Table):
    """SCD Type 2 table that stores closed versions in separate files, which merges rarely rewrite.

    Compaction sorts closed versions by end time and current versions by key. Each merge expects
    at most one row per key and applies the function of the same name in ``operators.history``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dimension: DimensionSpec,
        clock: Clock = utc_now,
        codec: str | None = None,
    ):
        sort_cols = [dimension.end, *dimension.keys]
        super().__init__(spark, path, dimension.current, clock, sort_cols, codec=codec)
        self.dimension = dimension

    def version_every_arrival(
        self, versions_df: DataFrame, batch: Batch | None = None
    ) -> None:
        merge_fn = partial(history.version_every_arrival, dimension=self.dimension)
        self._merge(versions_df, merge_fn, batch, among=self.dimension.current)

    def version_on_change(
        self,
        source_df: DataFrame,
        tracked: Sequence[str],
        at: datetime,
        batch: Batch | None = None,
    ) -> None:
        merge_fn = partial(
            history.version_on_change, dimension=self.dimension, tracked=tracked, at=at
        )
        self._merge(source_df, merge_fn, batch, among=self.dimension.current)

    def expire_on_match(
        self, versions_df: DataFrame, batch: Batch | None = None
    ) -> None:
        merge_fn = partial(history.expire_on_match, dimension=self.dimension)
        self._merge(versions_df, merge_fn, batch, among=self.dimension.current)

    def expire_on_hash(
        self,
        source_df: DataFrame,
        hash_column: str,
        at: datetime,
        batch: Batch | None = None,
    ) -> None:
        merge_fn = partial(
            history.expire_on_hash,
            dimension=self.dimension,
            hash_column=hash_column,
            at=at,
        )
        self._merge(source_df, merge_fn, batch, among=None)

    def _merge(
        self,
        source_df: DataFrame,
        merge_fn: Merge,
        batch: Batch | None,
        among: str | None,
    ) -> None:
        def build_initial_history(df: DataFrame) -> DataFrame:
            validity_cols = self.dimension.opening(lit(None).cast("timestamp"))
            return merge_fn(
                create_empty_df(self.spark, df.withColumns(validity_cols).schema), df
            )

        keys = self.dimension.keys
        merge_into(
            self,
            source_df,
            keys,
            merge_fn,
            batch,
            first_load=build_initial_history,
            among=among,
        )
