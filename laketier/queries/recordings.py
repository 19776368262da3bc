"""Helpers for reading the recorded tables and replaying a month of data in arrival order."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    concat_ws,
    count,
    expr,
    least,
    lit,
    pmod,
    regexp_extract,
    row_number,
    xxhash64,
)

from laketier.functions.clock import instant, utc_midnight, period_number
from laketier.functions.text import decode_folder_name, encode_folder_name
from laketier.operators.drift import HEADER, LINE
from laketier.operators.skew import lookup_join
from laketier.session import run_concurrently
from laketier.sizing import HOT_KEY_ROWS, get_setting, shuffle_partition_count
from laketier.sources.files import Location, ManagedFolder
from laketier.sources.parquet import write_parquet
from laketier.sources.scratch import materialize, scratch_folder, materialize_if_needed
from laketier.sources.table import Table
from laketier.streaming.feed import Feed
from laketier.streaming.landing import headed_lines, parquet_rows, text_lines

# The recordings cover January 2024. Jobs run at the two cutoffs and once more at month end.
CUTOFFS = (utc_midnight(2024, 1, 11), utc_midnight(2024, 1, 21))
MONTH_END = utc_midnight(2024, 2, 1)
RUN_TIMES = (*CUTOFFS, MONTH_END)
# Restart point for streams whose results do not depend on batch boundaries.
MID_MONTH = (utc_midnight(2024, 1, 16),)

FIRST_CUTOFF_SQL, SECOND_CUTOFF_SQL, MONTH_END_SQL = (
    f"TIMESTAMPTZ '{time}'" for time in RUN_TIMES
)
DELIVERY_SQL = f"""
    1 + (landed_at >= {FIRST_CUTOFF_SQL})::INT + (landed_at >= {SECOND_CUTOFF_SQL})::INT"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_table(spark: SparkSession, label: str) -> Table:
    return Table(spark, scratch_folder(spark, label))


def create_table_from(rows: DataFrame, label: str) -> Table:
    """Create a scratch table populated with ``rows``."""
    table = new_table(rows.sparkSession, label)
    table.replace(rows)
    return table


def split_by_cutoffs(
    rows: DataFrame, time_col: str, cutoffs: Sequence[datetime] = CUTOFFS
) -> list[DataFrame]:
    """Split rows into half-open time ranges at the cutoffs, with unbounded outer ranges."""
    return [
        _filter_time_range(rows, time_col, start, end)
        for start, end in pairwise([None, *cutoffs, None])
    ]


def snapshots_per_run(rows: DataFrame, time_col: str) -> list[DataFrame]:
    """Return a cumulative snapshot for each of the ``RUN_TIMES``; the last includes all rows."""
    return [_filter_time_range(rows, time_col, None, end) for end in [*CUTOFFS, None]]


def write_unnamed_parquet(rows: DataFrame, folder: str) -> None:
    """Write rows as Parquet, ignoring their recorded file names."""
    write_parquet(rows.drop("file_name"), folder)


def deliver(
    rows: DataFrame,
    landing_dir: str,
    cutoffs: Sequence[datetime] = CUTOFFS,
    write: Callable[[DataFrame, str], None] = write_unnamed_parquet,
) -> Iterator[int]:
    """Replay a recorded feed in one batch per period, yielding each batch number once published.

    Files are staged in a hidden folder and then moved, so readers never see partial writes.
    """
    spark = rows.sparkSession
    batches = split_by_cutoffs(rows, "landed_at", cutoffs)
    landing_zone = Location(spark, landing_dir)
    batch_by_dir = {ManagedFolder(landing_zone, "_upload"): batch for batch in batches}
    run_concurrently(
        spark,
        (
            partial(write, batch_by_dir[staging_dir], staging_dir.path)
            for staging_dir in batch_by_dir
        ),
    )
    for batch_number, staging_dir in enumerate(batch_by_dir, start=1):
        staging_dir.publish(landing_zone / f"delivery-{batch_number}")
        yield batch_number


def recorded_lines(lines: DataFrame, landing_dir: str) -> Feed:
    """Return a feed of lines delivered as Parquet, preserving recorded ids and landing times."""
    feed = parquet_rows(lines.sparkSession, landing_dir, lines.drop("file_name").schema)
    return Feed(feed.stream.drop("row_id").withColumnRenamed("line_id", "row_id"))


def write_named_parquet(rows: DataFrame, folder: str) -> None:
    """Write rows as Parquet with ``file_name`` encoded in the path; see ``landed_file_name``."""
    salted_rows, _ = _split_into_parts(rows, ["file_name"], "row_id")
    columns = rows.drop("file_name").columns
    _write_parts(
        salted_rows, ["file_name"], "row_id", columns, folder, format="parquet"
    )


def write_text(lines: DataFrame, folder: str, separator: str) -> None:
    """Write lines as text files by ``file_name``, starting each part with its header, if any."""
    file_keys = [name for name in ("file_name", HEADER) if name in lines.columns]
    salted_rows, parts = _split_into_parts(lines, file_keys, "line_id")
    if HEADER in file_keys:
        salted_rows = salted_rows.unionByName(
            parts.withColumn(LINE, col(HEADER)), allowMissingColumns=True
        )
    _write_parts(
        salted_rows,
        file_keys,
        "line_id",
        [LINE],
        folder,
        format="text",
        lineSep=separator,
    )


class TextRecording:
    """Replays recorded lines as JSON or CSV files, restoring their ids and landing times on read.

    The text files do not store this metadata, so it is joined back on file and line number.
    """

    def __init__(
        self, lines: DataFrame, landing_dir: str, cutoffs: Sequence[datetime] = ()
    ):
        self.landing = landing_dir
        self.cutoffs = cutoffs
        self.separator = line_separator(lines)
        self._has_headers = HEADER in lines.columns
        self._file = ["file_name", "delivery", *([HEADER] if self._has_headers else [])]
        batched = lines.withColumn("delivery", period_number("landed_at", cutoffs))
        salted_rows, _ = _split_into_parts(batched, self._file, "line_id")
        line_number = row_number().over(Window.partitionBy("file").orderBy("line_id"))
        with_part_names = salted_rows.withColumn("file", _part_name(self._file))
        self._lines = materialize(with_part_names.withColumn("place", line_number))

    def deliveries(self) -> Iterator[int]:
        return deliver(self._lines, self.landing, self.cutoffs, self._write)

    def feed(self) -> Feed:
        open_feed = headed_lines if self._has_headers else text_lines
        return open_feed(self._lines.sparkSession, self.landing, self.separator).map(
            self._restore
        )

    def _write(self, lines: DataFrame, folder: str) -> None:
        if self._has_headers:
            headers = lines.where("place = 1").withColumns(
                {LINE: col(HEADER), "place": lit(0)}
            )
            lines = lines.unionByName(headers)
        options = {"format": "text", "lineSep": self.separator}
        _write_parts(lines, self._file, "place", [LINE], folder, **options)

    def _restore(self, lines: DataFrame) -> DataFrame:
        part_name = regexp_extract("source_file", r"/file=([^/]*)/[^/]*$", 1)
        line_number = col("row_id") + int(not self._has_headers)
        with_join_keys = lines.withColumns(
            {"file": part_name, "place": line_number}
        ).drop("row_id", "landed_at")
        metadata = self._lines.selectExpr(
            "file", "place", "line_id AS row_id", "landed_at"
        )
        return lookup_join(with_join_keys, metadata, ["file", "place"]).drop(
            "file", "place"
        )


def line_separator(lines: DataFrame) -> str:
    """Return a newline, or a unique delimiter if the lines contain embedded newlines."""
    text = concat(*(name for name in (LINE, HEADER) if name in lines.columns))
    return (
        "\n"
        if lines.where(text.contains("\n")).isEmpty()
        else f"\x1e{uuid.uuid4().hex}\n"
    )


def landed_file_name(path_col: str) -> Column:
    """Extract the recorded file name encoded in a landed file's path."""
    return decode_folder_name(
        regexp_extract(path_col, r"/file=([^/@]*)@[^/]*/[^/]*$", 1)
    )


def _filter_time_range(
    rows: DataFrame, time_col: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    if start:
        rows = rows.where(col(time_col) >= instant(start))
    return rows.where(col(time_col) < instant(end)) if end else rows


def _split_into_parts(
    rows: DataFrame, file: list[str], row_id: str
) -> tuple[DataFrame, DataFrame]:
    """Salt rows to split large files across tasks; return the salted rows and all file parts."""
    spark = rows.sparkSession
    required_parts = ceil(count("*") / get_setting(spark, HOT_KEY_ROWS))
    num_parts = least(required_parts, lit(shuffle_partition_count(spark)))
    part_counts = materialize_if_needed(
        rows.groupBy(*file).agg(num_parts.alias("parts"))
    )
    salted_rows = lookup_join(rows, part_counts, file).withColumn(
        "part", pmod(xxhash64(row_id), "parts")
    )
    return salted_rows, part_counts.withColumn(
        "part", expr("explode(sequence(0, parts - 1))")
    )


def _part_name(file: list[str]) -> Column:
    return concat_ws("@", encode_folder_name(col("file_name")), xxhash64(*file, "part"))


def _write_parts(
    salted_rows: DataFrame,
    file: list[str],
    row_id: str,
    columns: list[str],
    folder: str,
    **options: str,
) -> None:
    spark = salted_rows.sparkSession
    partitioned = (
        salted_rows.withColumn("file", _part_name(file))
        .repartition(shuffle_partition_count(spark), "file")
        .sortWithinPartitions("file", row_id)
        .select("file", *columns)
    )
    partitioned.write.save(folder, partitionBy="file", **options)
    if not Location(spark, folder).count("file=*"):
        # Write a file even for an empty batch so that readers can infer the schema.
        salted_rows.select(*columns).limit(0).write.save(f"{folder}/empty", **options)
