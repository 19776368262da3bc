"""Table maintenance: small-file compaction and expiration of old versions."""

import math
from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract, struct

from laketier.operators.file_listing import RETENTION, FileSizeThresholds
from laketier.session import run_concurrently
from laketier.sources.scratch import materialize, scratch_scope
from laketier.sources.sized import partition_by_file_size, partition_by_key_range
from laketier.sources.table import Table

# Caller-supplied callback that deletes a file or directory no retained version references.
OnExpired = Callable[[str], None]

AUTO_COMPACT_MIN_FILES = 16
FILES_PER_REWRITE = 10_000
# Target fraction of the maximum file size. Leaves headroom, as sizes are only known after writing.
_TARGET_FILL_RATIO = 0.875
_MAX_REWRITE_ATTEMPTS = 4
# Sort tasks per output file, since a full-size file takes gigabytes once decoded.
_SORTS_PER_FILE = 8
# Approximate input limit per rewrite, in full-size files, to keep the query plan small.
_FULL_FILES_PER_REWRITE = 128


class _FileSizeError(Exception):
    """Aborts a rewrite before it is committed and carries the file count to retry with."""

    def __init__(self, file_count: int):
        super().__init__(file_count)
        self.file_count = file_count


def small_files(
    table: Table, sizes: FileSizeThresholds = FileSizeThresholds()
) -> DataFrame:
    """Return the table's active files whose on-disk size is below the compaction threshold."""
    return table.files().where(col("size_bytes") < sizes.small)


def compact(
    table: Table, sizes: FileSizeThresholds = FileSizeThresholds(), at_least: int = 2
) -> bool:
    """Compact small files if there are ``at_least`` or more; return whether any were rewritten.

    Row contents and larger files are unchanged. Rows are sorted by the table's ``sorted_by``;
    without a sort order, consecutively written files are merged. Each partition of a partitioned
    table is counted and compacted separately, and very large sets of files are compacted in
    multiple rewrites.
    """
    if table.version().file_count < at_least:
        return False
    is_partitioned = bool(table.split_by or table.version().split_by)
    groups = _group_files(small_files(table, sizes), is_partitioned)
    batches = (
        batch
        for files in groups
        if len(files) >= at_least
        for batch in _split_into_rewrite_batches(files, sizes)
    )
    return any([_merge_files(table, files, sizes) for files in batches])


def auto_compact(
    table: Table, sizes: FileSizeThresholds = FileSizeThresholds()
) -> bool:
    """Compact only when enough small files accumulate, so it is cheap to run after every append."""
    return compact(table, sizes, AUTO_COMPACT_MIN_FILES)


def expire_versions(
    table: Table, retention: timedelta = RETENTION, on_expired: OnExpired | None = None
) -> list[str]:
    """Expire files referenced only by versions superseded more than ``retention`` ago.

    Files written through this ``Table`` instance are deleted. The library never deletes files that
    other runs wrote or left uncommitted: those paths are returned, and passed to ``on_expired``
    if provided. Like any write, this must not run concurrently with another writer.
    """
    # All earlier versions were already superseded by the time this version was written.
    oldest_retained = table.version_before(table.clock() - retention)
    expired_paths = table.unfinished() + table.expire_before(oldest_retained)
    for path in expired_paths if on_expired else ():
        on_expired(path)
    return expired_paths


def maintain(
    table: Table,
    retention: timedelta = RETENTION,
    on_expired: OnExpired | None = None,
    at_least: int = 2,
) -> list[str]:
    """Run ``compact``, then ``expire_versions``; return the paths left for the caller to delete."""
    compact(table, at_least=at_least)
    return expire_versions(table, retention, on_expired)


def maintain_all(
    tables: Sequence[Table],
    retention: timedelta = RETENTION,
    on_expired: OnExpired | None = None,
    at_least: int = 2,
) -> list[str]:
    """Compact a job's tables concurrently, then expire their old versions. See ``maintain``."""
    run_concurrently(
        tables[0].spark,
        (partial(compact, table, at_least=at_least) for table in tables),
    )
    return [
        path
        for table in tables
        for path in expire_versions(table, retention, on_expired)
    ]


def _group_files(files_df: DataFrame, is_partitioned: bool) -> Iterator[dict[str, int]]:
    """Yield single-partition path-to-size maps of up to ``FILES_PER_REWRITE`` files, oldest first."""
    partition = (
        regexp_extract("file_path", r"/split=([^/]*)/[^/]*$", 1)
        if is_partitioned
        else lit("")
    )
    listing_df = files_df.select(partition.alias("split"), "file_path", "size_bytes")
    while True:
        page = listing_df.orderBy("split", "file_path").take(FILES_PER_REWRITE)
        for _, group in groupby(page, itemgetter("split")):
            yield {path: size for _, path, size in group}
        if len(page) < FILES_PER_REWRITE:
            return
        cursor = struct(
            *(lit(page[-1][name]).alias(name) for name in ("split", "file_path"))
        )
        listing_df = listing_df.where(struct("split", "file_path") > cursor)


def _split_into_rewrite_batches(
    files: dict[str, int], sizes: FileSizeThresholds
) -> list[dict[str, int]]:
    """Split files into the fewest contiguous, even batches ``_FULL_FILES_PER_REWRITE`` allows."""
    total_bytes, offset = sum(files.values()) + 1, 0
    batches = [
        {}
        for _ in range(
            math.ceil(total_bytes / (sizes.largest * _FULL_FILES_PER_REWRITE))
        )
    ]
    for path, size in files.items():
        batches[offset * len(batches) // total_bytes][path] = size
        offset += size
    return batches


def _merge_files(
    table: Table, files: dict[str, int], sizes: FileSizeThresholds
) -> bool:
    """Merge files, retrying if the output violates ``sizes``, since merging changes compression."""
    file_count = _target_file_count(sum(files.values()), sizes)
    for _ in range(_MAX_REWRITE_ATTEMPTS):
        if file_count >= len(files):
            return False
        try:
            _rewrite(table, files, file_count, sizes)
            return True
        except _FileSizeError as error:
            file_count = error.file_count
    raise RuntimeError(
        f"could not fit the rows of {table.root.path} into files of {sizes}"
    )


def _target_file_count(total_bytes: int, sizes: FileSizeThresholds) -> int:
    return max(1, math.ceil(total_bytes / (sizes.largest * _TARGET_FILL_RATIO)))


def _rewrite(
    table: Table, files: dict[str, int], file_count: int, sizes: FileSizeThresholds
) -> None:
    version = table.version()
    sort_keys = [
        key
        for key in table.sorted_by or version.sorted_by
        if key in version.schema.names
    ]

    def validate_file_sizes(listing_df: DataFrame) -> None:
        output_sizes = [size for (size,) in listing_df.select("size_bytes").collect()]
        if max(output_sizes, default=0) > sizes.largest:
            raise _FileSizeError(
                _target_file_count(max(output_sizes) * file_count, sizes)
            )
        if (
            len(output_sizes) > sum(output_sizes) // sizes.small + 1
            and not table.rows_per_file
        ):
            raise _FileSizeError(_target_file_count(sum(output_sizes), sizes))

    def partition_for_write(df: DataFrame) -> DataFrame:
        if not sort_keys:
            return (
                df.coalesce(1)
                if file_count == 1
                else partition_by_file_size(df, file_count)
            )
        range_count = max(
            file_count, math.ceil(sum(files.values()) * _SORTS_PER_FILE / sizes.largest)
        )
        if range_count == 1:
            return df.coalesce(1).sortWithinPartitions(*sort_keys)
        partitioned_df = materialize(
            partition_by_key_range(df, sort_keys, range_count), table.codec
        )
        return partition_by_file_size(partitioned_df, file_count, in_order=True)

    with scratch_scope():
        table.repack(partition_for_write, list(files), validate_file_sizes)
