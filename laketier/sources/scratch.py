"""Working space that every executor can reach, under ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from laketier.sizing import is_small
from laketier.sources.files import Location, ManagedFolder
from laketier.sources.parquet import write_parquet

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return the path of a new ``managed_scratch_folder``."""
    return managed_scratch_folder(spark, prefix).path


def managed_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a new folder, removed when the enclosing ``scratch_scope`` or the application ends."""
    folder = ManagedFolder(Location(spark, _shared_root(spark)), prefix)
    scope = _scoped_folders.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the block's scratch folders on exit so that long-running jobs do not leak storage."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Compute ``df`` once, write it to shared storage and read it back.

    The copy survives executor loss, has no lineage, and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'rows')}/data"
    write_parquet(df, path, codec=codec)
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that will be read several times, unless recomputing is cheaper."""
    return df if is_small(df) else materialize(df)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="laketier-"))
    return sc.getCheckpointDir()
