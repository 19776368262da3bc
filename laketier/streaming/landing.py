"""Streaming feeds over a landing folder. Each feed reads every file under the folder once.

Rows have three lineage columns: ``source_file``, ``landed_at`` and ``row_id``. Files may supply
the last two; otherwise they default to the file's modification time and the row's position in
the file. None of them depends on how files are batched or split among tasks.
"""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    min_by,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from laketier.operators.drift import HEADER, LINE
from laketier.operators.skew import lookup_join
from laketier.sources.files import Location
from laketier.sources.parquet import (
    FILE_LISTING_SCHEMA,
    UnreadableFileError,
    make_schema_reader,
)
from laketier.sources.scratch import materialize
from laketier.streaming.feed import Feed

# Arrival order when the producer assigns row IDs across files.
ARRIVAL_ORDER = ("landed_at", "row_id", "source_file")
# Arrival order when the row ID is the row's position within its file.
FILE_ORDER = ("landed_at", "source_file", "row_id")
# Maximum files per micro-batch, oldest first; the rest are deferred to later batches.
FILES_PER_BATCH = 20_000
_FOOTER_THREADS = 16
_GLOB_METACHARACTERS = r"[\\*?\[\]{}]"


def lineage_columns(declared: StructType) -> list[Column]:
    """Return the lineage columns for a direct Parquet scan, except those in ``declared``."""
    sources = {
        "source_file": "_metadata.file_path",
        "landed_at": "_metadata.file_modification_time",
        "row_id": "_metadata.row_index",
    }
    return [
        col(field).alias(name)
        for name, field in sources.items()
        if name not in declared.names
    ]


def parquet_rows(spark: SparkSession, folder: str, schema: StructType) -> Feed:
    """Stream rows from Parquet files that match ``schema``. Undeclared columns are not read."""
    df = _reader(spark, folder).schema(schema).parquet(folder)
    return Feed(df.select("*", *lineage_columns(schema)))


def parquet_paths(spark: SparkSession, folder: str) -> Feed:
    """Stream each file's ``path``, for mixed-schema Parquet; see ``read_grouped_by_schema``."""
    files_df = (
        _reader(spark, folder)
        .format("binaryFile")
        .schema(FILE_LISTING_SCHEMA)
        .load(folder)
    )
    return Feed(
        files_df.selectExpr("path", "unix_micros(modificationTime) AS modified")
    )


def text_lines(spark: SparkSession, folder: str, separator: str | None = None) -> Feed:
    """Stream text files as ``raw_line`` rows, split on ``separator`` (default: any line break)."""
    return Feed(_lines(spark, folder, separator)).map(
        lambda lines: _add_row_id_and_header(lines).drop(HEADER)
    )


def headed_lines(
    spark: SparkSession, folder: str, separator: str | None = None
) -> Feed:
    """Stream each ``raw_line`` after a file's first line, which is attached as ``header_line``."""
    numbered_feed = Feed(_lines(spark, folder, separator)).map(_add_row_id_and_header)
    return numbered_feed.map(lambda lines: lines.where("row_id > 0"))


def read_grouped_by_schema(
    paths_df: DataFrame,
) -> tuple[list[DataFrame], DataFrame | None]:
    """Read a batch of ``parquet_paths`` into one DataFrame per distinct file schema.

    Spark reads all files of a scan under one schema and fails on a conflicting type, so the footers
    are read first and files with the same schema are scanned together. Files without a valid
    footer, if any, are returned separately as ``source_file``, ``landed_at`` and ``error``.
    """
    spark = paths_df.sparkSession
    read_schema = make_schema_reader(paths_df.sparkSession)
    paths_by_schema, bad_files = defaultdict(list), []
    with ThreadPoolExecutor(_FOOTER_THREADS) as pool:
        # Collects at most FILES_PER_BATCH paths, which Spark has already listed on the driver.
        futures = {
            file: pool.submit(read_schema, file.path) for file in paths_df.collect()
        }
    for (path, modified), future in futures.items():
        try:
            paths_by_schema[future.result()].append(
                re.sub(_GLOB_METACHARACTERS, r"\\\g<0>", path)
            )
        except UnreadableFileError as error:
            bad_files.append({"path": path, "modified": modified, "error": str(error)})
    dfs = [spark.read.parquet(*paths) for paths in paths_by_schema.values()]
    if not bad_files:
        return dfs, None
    columns = "path AS source_file", "timestamp_micros(modified) AS landed_at", "error"
    return dfs, spark.createDataFrame(pa.Table.from_pylist(bad_files)).selectExpr(
        *columns
    )


def _reader(spark: SparkSession, folder: str) -> DataStreamReader:
    Location(spark, folder).make_folder()
    # By default Spark ignores files a week older than the newest, which would skip restored files.
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge="36500d",
        maxFilesPerTrigger=FILES_PER_BATCH,
    )


def _lines(spark: SparkSession, folder: str, separator: str | None) -> DataFrame:
    lines = _reader(spark, folder).text(folder, lineSep=separator)
    return lines.selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_modification_time AS landed_at",
        "_metadata.file_block_start AS _block",
        f"value AS {LINE}",
    )


def _add_row_id_and_header(lines: DataFrame) -> DataFrame:
    """Add each line's position in its file as ``row_id``, and the first line as ``header_line``.

    A large file is read in blocks by several tasks, so a first pass counts the lines of each block.
    """
    lines = lines.withColumn("_id", monotonically_increasing_id())
    blocks_df = lines.groupBy("source_file", "_block").agg(
        count("*").alias("lines"),
        F.min("_id").alias("first"),
        min_by(LINE, "_id").alias(LINE),
    )
    file_window = Window.partitionBy("source_file").orderBy("_block")
    blocks_df = blocks_df.select(
        "source_file",
        "_block",
        (F.sum("lines").over(file_window) - col("lines") - col("first")).alias(
            "_shift"
        ),
        first(LINE).over(file_window).alias(HEADER),
    )
    joined_df = lookup_join(lines, materialize(blocks_df), ["source_file", "_block"])
    return joined_df.withColumn("row_id", expr("_id + _shift")).drop(
        "_block", "_id", "_shift"
    )
