"""Convert JSON lines, CSV lines or Parquet paths into typed rows under a schema drift policy."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import timedelta
from enum import StrEnum
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)
from pyspark.sql.streaming import StreamingQuery

from laketier.functions.shapes import create_empty_df, union_by_name
from laketier.operators import drift
from laketier.sources.parquet import to_utc_schema
from laketier.sources.schemas import SchemaStore
from laketier.sources.scratch import materialize
from laketier.sources.table import Batch, Table
from laketier.streaming import landing
from laketier.streaming.feed import Feed, Handler
from laketier.streaming.landing import ARRIVAL_ORDER

# More column names than this in one batch means that data is being misread as headers.
MAX_COLUMNS = 10_000
_RESERVED_NAMES = (
    *ARRIVAL_ORDER,
    drift.LINE,
    drift.HEADER,
    drift.RESCUED,
    drift.MALFORMED,
)
_METADATA_SCHEMA = (
    "source_file string, landed_at timestamp, row_id bigint, "
    f"{drift.RESCUED} string, {drift.MALFORMED} boolean"
)


class SchemaDriftPolicy(StrEnum):
    """How to handle undeclared columns. Values with a mismatched type are always rescued."""

    RESCUE = "rescue"
    ADD_COLUMNS = "add_columns"
    FAIL = "fail"


class SchemaDriftError(ValueError):
    """Raised when files contain undeclared columns. No data delivered with them was written."""

    def __init__(self, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(f"unknown columns: {', '.join(self.columns)}")


class RecordBatch(Protocol):
    """Format-specific interface to one micro-batch of a feed."""

    def unknown(self, schema: StructType) -> set[str]:
        """Return up to ``MAX_COLUMNS`` column names that are in the batch but not in ``schema``."""

    def carried(self) -> StructType:
        """Infer the schema of the batch's readable records."""

    def conform(self, schema: StructType) -> DataFrame:
        """Conform the records to ``schema``, as described in ``operators.drift``."""


class JsonRecordBatch:
    """A batch of ``text_lines``. A new column gets the type that most of its first values fit."""

    def __init__(self, lines: DataFrame):
        self.lines = lines

    def unknown(self, schema: StructType) -> set[str]:
        return _find_undeclared_columns(
            drift.infer_json_column_types(self.lines), schema
        )

    def carried(self) -> StructType:
        return build_schema(drift.infer_initial_json_types(self.lines, ARRIVAL_ORDER))

    def conform(self, schema: StructType) -> DataFrame:
        return drift.conform_json(self.lines, schema)


class CsvRecordBatch:
    """A batch of ``headed_lines``. New columns are typed as strings."""

    def __init__(self, lines: DataFrame):
        self.lines = lines

    def unknown(self, schema: StructType) -> set[str]:
        return _find_undeclared_columns(
            drift.get_csv_column_names(self.lines, readable_only=False), schema
        )

    def carried(self) -> StructType:
        names_df = drift.get_csv_column_names(self.lines, readable_only=True)
        return build_schema(names_df.withColumn("column_type", lit("string")))

    def conform(self, schema: StructType) -> DataFrame:
        return drift.conform_csv(self.lines, schema)


class ParquetRecordBatch:
    """A batch of ``parquet_paths``. New columns keep their source type.

    An unreadable file yields one malformed record, with the read error as its rescued data.
    """

    def __init__(self, paths_df: DataFrame):
        self.spark = paths_df.sparkSession
        self.layouts, self.unreadable = landing.read_grouped_by_schema(paths_df)

    def unknown(self, schema: StructType) -> set[str]:
        return {
            path
            for df in self.layouts
            for path in drift.find_unknown_fields(df.schema, schema)
        }

    def carried(self) -> StructType:
        return to_utc_schema(
            reduce(_merge_types, (df.schema for df in self.layouts), StructType())
        )

    def conform(self, schema: StructType) -> DataFrame:
        lineage = landing.lineage_columns(schema)
        dfs = [drift.conform_columns(df, schema, lineage) for df in self.layouts]
        if not dfs:
            dfs = [
                create_empty_df(self.spark, schema),
                create_empty_df(self.spark, _METADATA_SCHEMA),
            ]
        if self.unreadable is not None:
            errors_df = self.unreadable.withColumnRenamed("error", drift.RESCUED)
            dfs.append(errors_df.withColumn(drift.MALFORMED, lit(True)))
        return union_by_name(dfs)


@dataclass(frozen=True)
class IngestSource:
    """A feed, the parser for its ``records``, and the target ``schema`` to conform them to.

    Without a schema, one is inferred from the first non-empty batch, saved in the checkpoint and
    reused.
    """

    feed: Feed
    records: Callable[[DataFrame], RecordBatch]
    schema: StructType | None = None
    on_drift: SchemaDriftPolicy = SchemaDriftPolicy.RESCUE

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        file_format: str,
        schema: StructType | None = None,
        on_drift: SchemaDriftPolicy = SchemaDriftPolicy.RESCUE,
    ) -> IngestSource:
        """Create a source for files that land under ``folder``, in one of the ``FILE_FORMATS``."""
        open_feed, batch_cls = FILE_FORMATS[file_format]
        return cls(open_feed(spark, folder), batch_cls, schema, on_drift)

    def drain(
        self, handler: Handler, checkpoint: str, quarantine: Table | None = None
    ) -> None:
        """Pass the backlog to ``handler`` as typed rows, then stop.

        Malformed lines and unreadable files go to the ``quarantine`` table; without one they are
        flagged and passed on. The ``FAIL`` policy rejects the whole backlog on any schema drift.
        """
        self._typed(checkpoint).drain(
            self._setting_aside(quarantine, handler), checkpoint
        )

    def start(
        self,
        handler: Handler,
        checkpoint: str,
        every: timedelta,
        quarantine: Table | None = None,
    ) -> StreamingQuery:
        """Like ``drain``, but poll for new files until the returned query is stopped."""
        typed_feed = self._typed(checkpoint)
        return typed_feed.start(
            self._setting_aside(quarantine, handler), checkpoint, every
        )

    def _typed(self, checkpoint: str) -> Feed:
        store = SchemaStore(self.feed.stream.sparkSession, f"{checkpoint}/schema")
        if self.on_drift == SchemaDriftPolicy.FAIL:
            self._inspect_backlog(checkpoint, store)
        return self.feed.map(
            lambda batch_df: self._conform(self.records(batch_df), store)
        )

    def _inspect_backlog(self, checkpoint: str, store: SchemaStore) -> None:
        """Check the whole backlog for schema drift before writing any of it.

        A delivery can span several batches, and none may be written if a later one drifts.
        """
        unknown_columns: set[str] = set()

        def collect_unknown_columns(batch_df: DataFrame) -> None:
            records = self.records(batch_df)
            unknown_columns.update(records.unknown(self._known_schema(records, store)))

        self.feed.preview(collect_unknown_columns, checkpoint)
        if unknown_columns:
            raise SchemaDriftError(unknown_columns)

    def _known_schema(self, records: RecordBatch, store: SchemaStore) -> StructType:
        if self.schema and self.on_drift != SchemaDriftPolicy.ADD_COLUMNS:
            return self.schema
        if current_schema := store.load() or self.schema:
            return current_schema
        inferred = records.carried()
        if (
            inferred
            and not records.conform(inferred).where(~col(drift.MALFORMED)).isEmpty()
        ):
            store.save(inferred)
        return inferred

    def _conform(self, records: RecordBatch, store: SchemaStore) -> DataFrame:
        schema = current_schema = self._known_schema(records, store)
        if self.on_drift == SchemaDriftPolicy.FAIL:
            if unknown_columns := records.unknown(current_schema):
                raise SchemaDriftError(unknown_columns)
        elif self.on_drift == SchemaDriftPolicy.ADD_COLUMNS:
            schema = _evolve_schema(current_schema, records.carried())
            if schema != current_schema:
                store.save(schema)
        return records.conform(schema)

    def _setting_aside(self, quarantine: Table | None, handler: Handler) -> Handler:
        is_text = self.records is not ParquetRecordBatch

        def quarantine_malformed(df: DataFrame, batch: Batch) -> None:
            # Materializing is cheaper than reparsing, and a handler may read its input repeatedly.
            df = materialize(df) if is_text else df
            is_malformed = col(drift.MALFORMED)
            rescued_col = col(drift.RESCUED).alias(drift.LINE if is_text else "error")
            malformed_df = df.where(is_malformed).select(*ARRIVAL_ORDER, rescued_col)
            if is_text or not malformed_df.isEmpty():
                quarantine.append(malformed_df, batch)
            handler(df.where(~is_malformed).drop(drift.MALFORMED), batch)

        return handler if quarantine is None else quarantine_malformed


FILE_FORMATS = {
    "parquet": (landing.parquet_paths, ParquetRecordBatch),
    "json": (landing.text_lines, JsonRecordBatch),
    "csv": (landing.headed_lines, CsvRecordBatch),
}


def build_schema(columns_df: DataFrame) -> StructType:
    """Build a schema, sorted by name, from rows of ``column_name`` and ``column_type``."""
    rows = (
        columns_df.select("column_name", "column_type").limit(MAX_COLUMNS + 1).collect()
    )
    if len(rows) > MAX_COLUMNS:
        raise ValueError(f"the input has over {MAX_COLUMNS} distinct column names")
    fields = [
        StructField(name, DataType.fromDDL(ddl_type)) for name, ddl_type in sorted(rows)
    ]
    return StructType(fields)


def _find_undeclared_columns(columns_df: DataFrame, schema: StructType) -> set[str]:
    names_df = columns_df.select("column_name").orderBy("column_name")
    undeclared_df = names_df.where(
        ~col("column_name").isin(*map(drift.sent_name, schema))
    )
    return {name for (name,) in undeclared_df.take(MAX_COLUMNS)}


def _merge_types(one: DataType, other: DataType) -> DataType:
    """Merge structs recursively and widen int to long or float to double; else return ``one``."""
    if isinstance(one, StructType) and isinstance(other, StructType):
        types = {field.name: field.dataType for field in one}
        for field in other:
            types[field.name] = _merge_types(
                types.get(field.name, field.dataType), field.dataType
            )
        return StructType([StructField(*field) for field in types.items()])
    widens = (one, other) in ((IntegerType(), LongType()), (FloatType(), DoubleType()))
    return other if widens else one


def _evolve_schema(current: StructType, incoming: StructType) -> StructType:
    """Add new columns under sanitized names, skipping case-insensitive duplicates."""
    evolved = StructType(list(current))
    for field in incoming:
        if field.name.lower() in (
            drift.sent_name(column).lower() for column in evolved
        ):
            continue
        used_names = {name.lower() for name in (*evolved.names, *_RESERVED_NAMES)}
        name = re.sub(r"\W", "_", field.name, flags=re.ASCII).lstrip("_") or "unnamed"
        while name.lower() in used_names:
            name += "_"
        rename_metadata = {} if name == field.name else {drift.SENT_AS: field.name}
        evolved.add(
            name, field.dataType, metadata={drift.INFERRED: True, **rename_metadata}
        )
    return evolved
