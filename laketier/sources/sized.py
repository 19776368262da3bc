"""Control output file sizes when partitioning by skewed groups or by key ranges."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from laketier.functions.columns import column_named
from laketier.functions.text import encode_folder_name
from laketier.operators.file_listing import FileSizeThresholds
from laketier.operators.skew import lookup_join
from laketier.session import run_concurrently
from laketier.sizing import shuffle_partition_count
from laketier.sources.scratch import materialize, scratch_folder, scratch_scope

# Uncompressed size of a sample write, as a fraction of the target file size.
_SAMPLE_FRACTION = 0.25
_FIXED_WIDTH_BYTES = 8
_FILE = "_metadata.file_path"
_SIZE = "_metadata.file_size"
_ROW = "_metadata.row_index"
_END_OF_FILE = 2**63 - 1


class _RowRange(NamedTuple):
    """The rows of a file from index ``start`` (inclusive) to ``end`` (exclusive)."""

    file: str
    start: int
    end: int


def write_sized(
    df: DataFrame,
    path: str,
    group_col: str,
    identity: Sequence[str],
    target_bytes: int = FileSizeThresholds().largest,
) -> None:
    """Write ``df`` to a new ``path``, partitioned by ``group_col``, in files near the target size.

    A group whose uncompressed size fits the target is written as one file. For larger groups, the
    compression ratio is estimated from a small sample write, and rows are distributed across files
    by the hash of the ``identity`` columns. The layout is independent of the input partitioning.
    """
    split_df = df.withColumn("split", encode_folder_name(col(group_col)))
    row_hash = xxhash64(*identity)
    with scratch_scope():
        sizes = materialize(
            split_df.groupBy("split").agg(
                F.sum(_uncompressed_row_bytes(df)).alias("bytes")
            )
        )
        if not sizes.where(col("bytes") > target_bytes).isEmpty():
            sizes = materialize(
                _estimate_compressed_sizes(split_df, sizes, row_hash, target_bytes)
            )
        file_counts = sizes.select(
            "split", ceil(col("bytes") / target_bytes).alias("_files")
        )
        (total_files,) = file_counts.agg(F.sum("_files")).first()
        num_partitions = max(total_files or 0, shuffle_partition_count(df.sparkSession))
        # Assign a group's files to consecutive partitions so that no two of them collide.
        partition_id = pmod(
            F.hash("split") + pmod(row_hash, col("_files")), lit(num_partitions)
        )
        partitioned_df = lookup_join(split_df, file_counts, ["split"]).repartitionById(
            num_partitions, partition_id.cast("int")
        )
        partitioned_df.drop("_files").write.partitionBy("split").parquet(path)


def partition_by_key_range(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df`` by ``keys``. By default, Spark picks the partition count.

    The key ranges of the resulting files overlap only at their boundaries. A hot key can span
    several partitions.
    """
    hashable_cols = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    range_cols = [*keys, xxhash64(*map(column_named, hashable_cols))]
    partitioned_df = (
        df.repartitionByRange(num_partitions, *range_cols)
        if num_partitions
        else df.repartitionByRange(*range_cols)
    )
    return partitioned_df.sortWithinPartitions(*keys)


def partition_by_file_size(
    df: DataFrame, num_partitions: int, in_order: bool = False
) -> DataFrame:
    """Split a DataFrame read directly from files into partitions of equal on-disk size.

    Each partition holds consecutive files in name order, with files split at partition boundaries.
    There is no shuffle or sort, so tasks do not buffer rows in memory. With ``in_order``, each task
    also reads its files in name order, at the cost of one scan per file.
    """

    def read_partition(row_ranges: list[_RowRange]) -> DataFrame:
        if in_order:
            return reduce(
                DataFrame.union,
                (
                    _filter_row_range(df, row_range, row_range)
                    for row_range in row_ranges
                ),
            )
        return _filter_row_range(df, row_ranges[0], row_ranges[-1])

    partitions = map(read_partition, _plan_equal_partitions(df, num_partitions))
    # Spark collapses a union of single-partition inputs into one; adding an empty scan prevents it.
    empty_scan = df.where(col(_FILE) == "")
    return reduce(
        DataFrame.union,
        [*(partition.coalesce(1) for partition in partitions), empty_scan],
    )


def folder_sizes(df: DataFrame, group_col: str) -> DataFrame:
    """Return the row count, file count, total bytes and largest file size for each group.

    ``df`` must be read directly from files.
    """
    file_stats = df.groupBy(
        group_col, "_metadata.file_path", "_metadata.file_size"
    ).count()
    return file_stats.groupBy(group_col).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("file_count"),
        F.sum("file_size").alias("total_bytes"),
        F.max("file_size").alias("largest_bytes"),
    )


def _plan_equal_partitions(df: DataFrame, num_partitions: int) -> list[list[_RowRange]]:
    """Assign row ranges to partitions in file name order, assuming uniform row size per file.

    Rows are counted only for files that cross a partition boundary, which avoids a group-by on file.
    """
    # Safe to collect: one row per file, and the driver already holds the file listing.
    sizes = dict(sorted(df.where(col(_ROW) == 0).select(_FILE, _SIZE).collect()))
    target_bytes = sum(sizes.values()) // num_partitions + 1
    files = list(
        zip(sizes, sizes.values(), accumulate(sizes.values(), initial=0), strict=False)
    )
    boundary_files = [
        file
        for file, size, offset in files
        if offset // target_bytes < (offset + size) // target_bytes
    ]
    row_counts = _row_counts(df, boundary_files)
    partitions = [[] for _ in range(num_partitions)]
    for file, size, offset in files:
        if (row_count := row_counts.get(file)) is None:
            partitions[offset // target_bytes].append(_RowRange(file, 0, _END_OF_FILE))
            continue
        for index in range(offset // target_bytes, (offset + size) // target_bytes + 1):
            start, end = (
                (boundary * target_bytes - offset) * row_count // size
                for boundary in (index, index + 1)
            )
            if (start := max(start, 0)) < (end := min(end, row_count)):
                partitions[index].append(_RowRange(file, start, end))
    return [partition for partition in partitions if partition]


def _row_counts(df: DataFrame, files: Sequence[str]) -> dict[str, int]:
    """Count the rows in each of ``files`` without opening any other file."""
    count_actions = (df.where(col(_FILE) == file).count for file in files)
    return dict(
        zip(files, run_concurrently(df.sparkSession, count_actions), strict=True)
    )


def _filter_row_range(df: DataFrame, first: _RowRange, last: _RowRange) -> DataFrame:
    """Select rows from the start of ``first`` to the end of ``last``, pruning all other files."""
    file, row_index = col(_FILE), col(_ROW)
    is_before_start = (file == first.file) & (row_index < first.start)
    is_past_end = (file == last.file) & (row_index >= last.end)
    return df.where(
        file.between(first.file, last.file) & ~is_before_start & ~is_past_end
    )


def _estimate_compressed_sizes(
    split_df: DataFrame, sizes: DataFrame, row_hash: Column, target_bytes: int
) -> DataFrame:
    """Scale the ``bytes`` of each large group by the compression ratio of a sample write."""
    spark = split_df.sparkSession
    sample_path = f"{scratch_folder(split_df.sparkSession, 'trial')}/data"
    sample_modulus = ceil(col("bytes") / (target_bytes * _SAMPLE_FRACTION))
    large_groups = sizes.where(col("bytes") > target_bytes).select(
        "split", sample_modulus.alias("_one_in")
    )
    sample_df = lookup_join(split_df, large_groups, ["split"], "inner").where(
        pmod(row_hash, col("_one_in")) == 0
    )
    sample_df.drop("_one_in").repartition("split").write.partitionBy("split").parquet(
        sample_path
    )
    ratios = (
        spark.read.schema(split_df.schema)
        .parquet(sample_path)
        .groupBy("split", "_metadata.file_path", "_metadata.file_size")
        .agg(F.sum(_uncompressed_row_bytes(split_df.drop("split"))).alias("plain"))
        .groupBy("split")
        .agg((F.sum("file_size") / F.sum("plain")).alias("ratio"))
    )
    compressed_bytes = col("bytes") * coalesce("ratio", lit(1.0))
    return sizes.join(ratios, "split", "left").select(
        "split", compressed_bytes.alias("bytes")
    )


def _uncompressed_row_bytes(df: DataFrame) -> Column:
    """Estimate the uncompressed size of each row in bytes."""

    def variable_width_bytes(field: StructField) -> Column:
        value = column_named(field.name)
        if isinstance(field.dataType, StructType | ArrayType | MapType | VariantType):
            value = to_json(value)
        elif not isinstance(field.dataType, StringType | BinaryType):
            return lit(0)
        return coalesce(octet_length(value), lit(0))

    fixed_bytes = lit(_FIXED_WIDTH_BYTES * len(df.schema)).cast("bigint")
    return sum(map(variable_width_bytes, df.schema), fixed_bytes)
