"""Helpers for building small inputs and comparing results."""

import io
import math
import shutil
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NoReturn

import duckdb
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

# Forces small test inputs through the code paths used for large, skewed tables.
LARGE_INPUT_CONF = {
    "spark.laketier.smallInputBytes": "0",
    "spark.laketier.largeInputBytes": "0",
    "spark.laketier.hotKeyRows": "16",
    "spark.laketier.pruneRatio": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


def crash(*_: object) -> NoReturn:
    raise SimulatedCrash


def make_cleanup_callback(root: Path) -> Callable[[str], None]:
    """Return an ``on_expired`` callback that only deletes paths under the test's ``root``."""

    def remove(expired_path: str) -> None:
        path = Path(expired_path)
        assert path.is_relative_to(root)
        shutil.rmtree(path) if path.is_dir() else path.unlink()

    return remove


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def day(number: float) -> datetime:
    """Return the UTC timestamp for a day of January 2024, e.g. ``day(2.5)`` is noon on the 2nd."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=number - 1)


def frame(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(_make_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def write_parquet_file(path: Path, ddl: str, rows: Iterable[Sequence]) -> None:
    """Atomically write a single Parquet file with PyArrow, simulating a non-Spark producer."""
    path.parent.mkdir(parents=True, exist_ok=True)
    staging_path = path.with_name("_upload")
    parquet.write_table(_make_arrow_table(ddl, rows), staging_path)
    staging_path.rename(path)


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition, with AQE disabled to prevent coalescing."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return max(
            count for _, count in df.groupBy(spark_partition_id()).count().collect()
        )


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting the given SQL expressions first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sort_rows(tuple(record.values()) for record in records(selected_df))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that rows and types match the reference SQL, comparing only the columns it returns."""
    expected = run_sql(sql, data_dir)
    actual = result.select(*expected.column_names).toArrow()
    assert _get_type_names(actual) == _get_type_names(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _make_arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def _get_type_names(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type).partition(", tz")[0] for field in table.schema}


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
    if isinstance(value, dict | list):
        return (1, repr(value))
    return (0,) if value is None else (1, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
