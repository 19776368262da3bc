"""Versioned tables stored as immutable, atomically committed Parquet folders.

Overwriting Parquet in place destroys a table if the job fails, and retrying an append duplicates
rows. Each write therefore goes to a new folder, which a single rename commits as the next version::

    silver/00000001-append/part-*.parquet
    silver/00000002-update/part-*.parquet
    silver/00000002-update/_version.json    the schema, and which earlier files are still live

A table supports one writer at a time. Like a streaming checkpoint, it requires a file system with
atomic renames.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StructType,
)

from laketier.functions.clock import EPOCH, Clock, utc_now
from laketier.functions.shapes import align_to_schema, create_empty_df
from laketier.functions.text import encode_folder_name
from laketier.sizing import is_small
from laketier.sources.files import Location, ManagedFolder
from laketier.sources.parquet import FILE_LISTING_SCHEMA, list_files, write_parquet

Transform = Callable[[DataFrame], DataFrame]

VERSION_FILE = "_version.json"
_STAGING = "_staging"
_APPEND, _UPDATE = "append", "update"
_FOLDER_NAME = rf"(\d{{8,}})-(?:{_APPEND}|{_UPDATE})"
_DATA_FILES = "{part-*,*/part-*}"
_FILE_IN_TABLE = rf"{_FOLDER_NAME}/(?:split=[^/]*/)?[^/]+$"


class Batch(NamedTuple):
    """Idempotency key for one write in a sequence, which lets a table skip replays."""

    writer: str
    number: int


@dataclass(frozen=True)
class Version:
    """Table metadata as of one commit. Version 0 represents a table that does not exist yet."""

    number: int = 0
    # Stable identifier for the lifetime of the table, even if it is moved.
    table_id: str = ""
    written_at: datetime = EPOCH
    schema: StructType = field(default_factory=StructType)
    # Live file count for each folder that holds rows of this version.
    folders: dict[str, int] = field(default_factory=dict)
    # Files in those folders that have been superseded by a rewrite.
    retired: list[str] = field(default_factory=list)
    # The last committed batch number of each writer.
    batches: dict[str, int] = field(default_factory=dict)
    # The latest append with files that were rewritten in this version or an earlier one.
    superseded_append: int = 0
    # Partitioning and sort order for subsequent writes; see ``Table``.
    split_by: str | None = None
    sorted_by: list[str] = field(default_factory=list)

    @property
    def file_count(self) -> int:
        return sum(self.folders.values())

    def without(self, files: Collection[str] | None) -> Version:
        """Return a copy with the given live files removed, or all of them if ``files`` is None."""
        removed_counts = Counter(
            self.folders if files is None else map(_folder_of, files)
        )
        folders = Counter(self.folders) - removed_counts
        retired = [
            file
            for file in (*self.retired, *(files or ()))
            if _folder_of(file) in folders
        ]
        append_versions = (
            _parse_version_number(folder)
            for folder in removed_counts
            if folder.endswith(_APPEND)
        )
        superseded = max([self.superseded_append, *append_versions])
        return replace(
            self, folders=dict(folders), retired=retired, superseded_append=superseded
        )

    def to_json(self) -> str:
        serialized = {
            "written_at": self.written_at.isoformat(),
            "schema": self.schema.jsonValue(),
        }
        return json.dumps(vars(self) | serialized)

    @classmethod
    def from_json(cls, text: str) -> Version:
        fields = json.loads(text)
        fields["written_at"] = datetime.fromisoformat(fields["written_at"])
        fields["schema"] = StructType.fromJson(fields["schema"])
        return cls(**fields)


class Table:
    """A versioned table at ``path``, created on first write.

    ``split_by`` is the partition column: its values never share a file, so updating one partition
    leaves the others untouched. ``sorted_by`` is the sort order that compaction maintains. Both are
    stored in the table metadata. Writes take an optional ``batch`` and are a no-op if that batch
    has already been committed. ``codec`` is the compression codec for new files, unless the session
    configures its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        split_by: str | None = None,
        clock: Clock = utc_now,
        sorted_by: Sequence[str] = (),
        rows_per_file: int | None = None,
        codec: str | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.split_by = split_by
        self.clock = clock
        self.sorted_by = sorted_by
        self.rows_per_file = rows_per_file
        self.codec = codec
        self._own_folders: dict[str, ManagedFolder] = {}
        self._last_seen = Version()

    def version(self, number: int | None = None) -> Version:
        """Return the latest version, or the retained version with the given ``number``."""
        if number is not None:
            if not (version := self._retained(number)).number:
                raise LookupError(f"{self.root.path} has no retained version {number}")
            return version
        # Checking for the next version is cheap; listing a table that a stream writes to is not.
        cached = self._last_seen.number
        if not cached or self._description(cached + 1) or not self._description(cached):
            latest = max(self._version_folders(), default=0)
            self._last_seen = self.version(latest) if latest else Version()
        return self._last_seen

    def versions(self) -> list[Version]:
        """Return all retained versions, oldest first."""
        versions = map(self._retained, sorted(self._version_folders()))
        return [version for version in versions if version.number]

    def version_before(self, timestamp: datetime) -> Version:
        """Return the last retained version written before ``timestamp``, or version 0 if none."""
        numbers = sorted(self._version_folders())
        index = bisect_left(
            numbers, timestamp, key=lambda number: self._retained(number).written_at
        )
        return self._retained(numbers[index - 1]) if index else Version()

    def version_at(self, batch: Batch) -> Version:
        """Return the last retained version with no later batch from this writer, or version 0."""
        version = self.version()
        while version.batches.get(batch.writer, 0) > batch.number:
            version = self._retained(version.number - 1)
        return version

    def exists(self) -> bool:
        return self.version().number > 0

    def last_batch(self, writer: str, default: int = 0) -> int:
        return self.version().batches.get(writer, default)

    def has(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number <= self.last_batch(
            batch.writer, default=-1
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of ``version`` (default: latest). Later writes do not affect it."""
        return self._rows(self.version(version))

    def read_at_least(self, version: int) -> DataFrame:
        """Read ``version``, falling back to the latest version if it has expired."""
        return self.read(version if self._description(version) else None)

    def read_appended(
        self, after_version: int, until_version: int | None = None
    ) -> DataFrame:
        """Read the rows appended after ``after_version`` without opening older files."""
        latest = self.version()
        self.require_appends(after_version)
        version_range = range(after_version + 1, (until_version or latest.number) + 1)
        return self._scan(self._paths(self._appends(version_range)), latest.schema)

    def require_appends(self, after_version: int) -> None:
        """Raise ``LookupError`` if rows appended after ``after_version`` may have expired."""
        if after_version < self.version().number and not self._description(
            after_version + 1
        ):
            retained = map(self._retained, sorted(self._version_folders()))
            oldest = next(version for version in retained if version.number)
            if oldest.superseded_append > after_version:
                raise LookupError(
                    f"{self.root.path} has expired appends after {after_version}"
                )

    def read_written_after(self, base: Version) -> DataFrame:
        """Read the live files written after ``base``, which hold a superset of the changed rows."""
        latest = self.version()
        new_folders = {
            name: n
            for name, n in latest.folders.items()
            if _parse_version_number(name) > base.number
        }
        return self._rows(replace(latest, folders=new_folders))

    def last_append(self) -> int:
        """Return the version number of the latest append, or 0 if there is none."""
        latest = self.version()
        append_folders = self._appends(
            range(latest.number, latest.superseded_append, -1)
        )
        return next(
            map(_parse_version_number, append_folders), latest.superseded_append
        )

    def read_last_appended(self) -> DataFrame:
        return self.read_appended(max(self.last_append() - 1, 0))

    def read_with_files(self) -> DataFrame:
        """Read the table with each row's file path (``data_file``) and size (``file_bytes``)."""
        version = self.version()
        path = "_metadata.file_path" if version.folders else "''"
        size = "_metadata.file_size" if version.folders else "0L"
        return self._rows(version).selectExpr(
            "*", f"{path} AS data_file", f"{size} AS file_bytes"
        )

    def read_everything(self) -> DataFrame:
        """Read all committed files that are still in storage, including superseded ones."""
        return self._scan(
            self._paths(self._version_folders().values()), self.version().schema
        )

    def files(self, version: int | None = None) -> DataFrame:
        """List ``file_path`` and ``size_bytes`` for each file in ``version`` (default: latest)."""
        return self._listing(self._live_paths(self.version(version)))

    def all_files(self) -> DataFrame:
        """Like ``files``, but list all committed files that are still in storage."""
        return self._listing(self._paths(self._version_folders().values()))

    def files_holding(self, row_filter: Transform) -> list[str]:
        """Return the live files that contain a row selected by ``row_filter``."""
        # Safe to collect: only paths, and the driver already holds the full list to plan the scan.
        matching_files = (
            row_filter(self.read_with_files()).select("data_file").distinct()
        )
        return [path for (path,) in matching_files.collect()]

    def append_numbers(self, files_per_batch: int) -> DataFrame:
        """Stream the version ``number`` of each appended file without opening the files."""
        options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(FILE_LISTING_SCHEMA)
            .options(**options)
        )
        version_number = (
            regexp_extract("path", _FILE_IN_TABLE, 1).cast("long").alias("number")
        )
        return reader.load(f"{self.root.path}/*-{_APPEND}").select(version_number)

    def append(
        self, rows: DataFrame, batch: Batch | None = None, apart: str | None = None
    ) -> None:
        """Append rows with schema evolution: new columns are added and missing ones read as null.

        If the table has no ``split_by``, ``apart`` names a partition column for this write only.
        """
        if self.has(batch):
            return
        base = self.version()
        if base.number and base.schema.simpleString() != rows.schema.simpleString():
            rows = align_to_schema(rows, base.schema)
        self._publish(_APPEND, rows, base, batch, apart=apart)

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        if not self.has(batch):
            self._publish(_UPDATE, rows, self.version().without(None), batch)

    def update(
        self, transform: Transform, row_filter: Transform, batch: Batch | None = None
    ) -> None:
        """Rewrite the files with rows selected by ``row_filter``, or all files of a small table."""
        if not self.has(batch):
            files = None if is_small(self.read()) else self.files_holding(row_filter)
            self.rewrite(transform, files, batch)

    def rewrite(
        self,
        transform: Transform,
        files: Sequence[str] | None = None,
        batch: Batch | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace live ``files`` (default: all) with the result of ``transform`` on their rows.

        If the new schema is incompatible with the remaining files, they are rewritten too.
        ``verify`` receives the listing of the new files before the commit and may raise to abort.
        """
        if self.has(batch):
            return
        base = self.version()
        if files is not None and len(files) < base.file_count:
            relative_paths = list(map(_relative_file_path, files))
            rows = transform(self._scan(self._paths(relative_paths), base.schema))
            if _is_read_compatible(base.schema, rows.schema.toNullable()):
                self._publish(
                    _UPDATE, rows, base.without(relative_paths), batch, verify
                )
                return
        self._publish(
            _UPDATE, transform(self._rows(base)), base.without(None), batch, verify
        )

    def repack(
        self,
        repartition: Transform,
        files: Sequence[str],
        verify: Callable[[DataFrame], None],
    ) -> None:
        """Rewrite ``files`` using ``repartition``, which must not modify the rows.

        If all rows share one split value, they are written directly to its folder. This avoids a
        sort on the split column in each task.
        """
        base = self.version()
        relative_paths = list(map(_relative_file_path, files))
        rows = self._scan(self._paths(relative_paths), base.schema)
        split_by = self.split_by or base.split_by
        split = (
            _single_split_value(rows, split_by)
            if split_by and not is_small(rows)
            else None
        )
        self._publish(
            _UPDATE,
            repartition(rows),
            base.without(relative_paths),
            None,
            verify,
            split=split,
        )

    def expire_before(self, oldest: Version) -> list[str]:
        """Expire the data and metadata needed only by versions before ``oldest``.

        Paths written by this instance are deleted. Paths written by earlier runs are returned
        instead, in a safe deletion order: a version's metadata file comes before its data.
        """
        old_folders = [
            name for n, name in self._version_folders().items() if n < oldest.number
        ]
        expired = [f"{folder}/{VERSION_FILE}" for folder in old_folders]
        expired += [
            folder for folder in old_folders if folder not in oldest.folders
        ] + oldest.retired
        pending_deletes = []
        for path in expired:
            folder, _, name = path.partition("/")
            if folder in self._own_folders:
                self._own_folders[folder].remove(name)
            elif (self.root / path).exists():
                pending_deletes.append((self.root / path).path)
        return pending_deletes

    def unfinished(self) -> list[str]:
        """Return the staging folders orphaned by writers that were killed before committing."""
        staging = self.root / _STAGING
        return [(staging / name).path for name in staging.names()]

    def _publish(
        self,
        operation: str,
        rows: DataFrame,
        base: Version,
        batch: Batch | None,
        verify: Callable[[DataFrame], None] | None = None,
        apart: str | None = None,
        split: str | None = None,
    ) -> None:
        schema = rows.schema.toNullable()
        if base.folders and not _is_read_compatible(base.schema, schema):
            raise TypeError(
                f"the files of {self.root.path} are {base.schema.simpleString()} "
                f"and cannot be read as {schema.simpleString()}"
            )
        name = _folder_name(base.number + 1, operation)
        folder = ManagedFolder(self.root / _STAGING, operation)
        split_by = self.split_by or base.split_by
        try:
            if split:
                self._write_files(rows, f"{folder.path}/split={split}", None)
            else:
                self._write_files(rows, folder.path, split_by or apart)
            if verify:
                verify(list_files(self.spark, [folder.path]))
            file_count = folder.count(_DATA_FILES)
            version = replace(
                base,
                number=base.number + 1,
                table_id=base.table_id or uuid.uuid4().hex,
                written_at=self.clock(),
                schema=schema,
                folders=base.folders | ({name: file_count} if file_count else {}),
                batches=base.batches | ({batch.writer: batch.number} if batch else {}),
                split_by=split_by,
                sorted_by=list(self.sorted_by or base.sorted_by),
            )
            (folder / VERSION_FILE).write_text(version.to_json())
            if self.version().number != base.number:
                raise RuntimeError(
                    f"another writer has changed {self.root.path} meanwhile"
                )
            folder.publish(self.root / name)
        except Exception:
            folder.remove()
            raise
        self._own_folders[name], self._last_seen = folder, version

    def _write_files(self, rows: DataFrame, path: str, split_by: str | None) -> None:
        if split_by is None:
            write_parquet(
                rows, path, rows_per_file=self.rows_per_file, codec=self.codec
            )
            return
        rows = rows.select("*", _split_value(rows, split_by).alias("split"))
        write_parquet(rows, path, "split", self.rows_per_file, self.codec)

    def _version_folders(self) -> dict[int, str]:
        matches = (re.fullmatch(_FOLDER_NAME, name) for name in self.root.names())
        return {int(match[1]): match[0] for match in matches if match}

    def _appends(self, numbers: Iterable[int]) -> Iterator[str]:
        names = (_folder_name(number, _APPEND) for number in numbers)
        return (name for name in names if (self.root / name).exists())

    def _description(self, number: int) -> Location | None:
        names = (
            f"{_folder_name(number, operation)}/{VERSION_FILE}"
            for operation in (_UPDATE, _APPEND)
        )
        return next(
            (self.root / name for name in names if (self.root / name).exists()), None
        )

    def _retained(self, number: int) -> Version:
        """Load the version with this number, or return version 0 if it has expired."""
        metadata_file = self._description(number)
        return (
            Version.from_json(metadata_file.read_text()) if metadata_file else Version()
        )

    def _rows(self, version: Version) -> DataFrame:
        if not version.number:
            raise FileNotFoundError(f"there is no table at {self.root.path}")
        return self._scan(self._live_paths(version), version.schema)

    def _live_paths(self, version: Version) -> list[str]:
        """Return the version's fully live folders, plus the live files of its other folders."""
        retired = set(version.retired)
        partial_folders = version.folders.keys() & map(_folder_of, retired)
        files = (
            self._scan(self._paths(partial_folders), version.schema).inputFiles()
            if partial_folders
            else []
        )
        relative_paths = (version.folders.keys() - partial_folders) | (
            set(map(_relative_file_path, files)) - retired
        )
        return self._paths(sorted(relative_paths))

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _listing(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, "file_path string, size_bytes bigint")
        return list_files(self.spark, paths)

    def _paths(self, relative_paths: Iterable[str]) -> list[str]:
        return [(self.root / path).path for path in relative_paths]


def _split_value(rows: DataFrame, split_by: str) -> Column:
    is_boolean = rows.schema[split_by].dataType == BooleanType()
    return col(split_by) if is_boolean else encode_folder_name(col(split_by))


def _single_split_value(rows: DataFrame, split_by: str) -> str | None:
    """Return the folder-encoded split value if all rows share one, otherwise None."""
    values = rows.select(_split_value(rows, split_by).cast("string")).distinct().take(2)
    return values[0][0] if len(values) == 1 else None


def _folder_name(number: int, operation: str) -> str:
    return f"{number:08d}-{operation}"


def _folder_of(file: str) -> str:
    return file.partition("/")[0]


def _parse_version_number(folder: str) -> int:
    return int(folder.partition("-")[0])


def _relative_file_path(path: str) -> str:
    return re.search(_FILE_IN_TABLE, path)[0]


def _is_read_compatible(stored_type: DataType, read_type: DataType) -> bool:
    """Return whether Spark's Parquet reader can read ``stored_type`` values as ``read_type``."""
    match stored_type, read_type:
        case StructType(), StructType():
            return all(
                subfield.name in read_type.names
                and _is_read_compatible(
                    subfield.dataType, read_type[subfield.name].dataType
                )
                for subfield in stored_type
            )
        case ArrayType(), ArrayType():
            return _is_read_compatible(stored_type.elementType, read_type.elementType)
        case (IntegerType(), LongType()) | (FloatType(), DoubleType()):
            return True
    return stored_type == read_type
