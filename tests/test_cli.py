"""End-to-end CLI tests, from file and database sources to the output tables."""

import pytest
from pyspark.sql.types import StructType

from laketier.cli import main
from laketier.operators.marks import Watermarks
from laketier.sources.origins import DatabaseSource
from laketier.sources.table import Table
from tests.support import (
    day,
    frame,
    get_max_partition_rows,
    write_lines,
    write_parquet_file,
    get_query_plan,
    collect_sorted_tuples,
)

ORDERS = "id int, changed timestamp, region int, amount double, quantity int"
LOAD_OPTIONS = [
    *("--table", "orders", "--key", "id", "--watermark", "changed"),
    *("--rule", "counted=quantity >= 0", "--gold", "region", "amount", "quantity"),
]


@pytest.fixture
def database(spark, tmp_path) -> str:
    """Create an empty in-memory Derby database in the Spark JVM and return its JDBC URL."""
    jvm = spark._jvm
    url = f"jdbc:derby:memory:{tmp_path.name}"
    jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    return url


def test_loads_database_table_incrementally(spark, database, tmp_path, monkeypatch):
    # Dummy password for the test; Derby accepts any value.
    monkeypatch.setenv("ORDERS_PASSWORD", "made-up")
    auth_options = [
        "--jdbc-option",
        "user=app",
        "--password-variable",
        "ORDERS_PASSWORD",
    ]
    for rows in (
        [(n, day(1), 1, 2.0, 1) for n in range(20)],
        [(0, day(2), 1, 22.0, 5), (1, day(2), 1, 99.0, -1), (50, day(1), 1, 99.0, 1)],
    ):
        frame(spark, ORDERS.upper(), rows).write.jdbc(database, "orders", mode="append")
        main(
            [
                "database",
                database,
                str(tmp_path),
                *LOAD_OPTIONS,
                *auth_options,
                "--split-by",
                "id",
            ]
        )
    assert collect_sorted_tuples(Table(spark, f"{tmp_path}/gold").read()) == [
        (1, 20, 3.0, 24)
    ]
    assert collect_sorted_tuples(
        Table(spark, f"{tmp_path}/log").read(), "records_processed"
    ) == [(2,), (20,)]


def test_jdbc_read_pushes_down_watermark_filter_and_balances_partitions(
    spark, database
):
    rows = [(n, day(n), 1, 2.0, 1) for n in range(100)]
    frame(spark, ORDERS.upper(), rows).write.jdbc(database, "orders")
    source = DatabaseSource(spark, database, "orders", split_by="id", connections=4)
    watermarks = Watermarks.of(
        frame(spark, "source_table string, mark timestamp", [("orders", day(79))])
    )
    incremental_df = watermarks.select(
        source.rows("changed", watermarks.oldest), "changed"
    )
    assert "*GreaterThan(CHANGED" in get_query_plan(incremental_df)
    assert incremental_df.count() == 20
    assert get_max_partition_rows(incremental_df) <= 7


def test_loads_directory_with_custom_layer_path(spark, tmp_path):
    write_parquet_file(tmp_path / "orders/a.parquet", ORDERS, [(1, day(1), 5, 2.0, 3)])
    path_options = ["--gold-path", f"{tmp_path}/published"]
    main(
        [
            "database",
            f"{tmp_path}/orders",
            f"{tmp_path}/lake",
            *LOAD_OPTIONS,
            *path_options,
        ]
    )
    assert collect_sorted_tuples(Table(spark, f"{tmp_path}/published").read()) == [
        (5, 1, 2.0, 3)
    ]


def test_loads_dimension_with_schema_file(spark, tmp_path):
    schema = StructType().add("sku", "string").add("price", "long")
    write_lines(tmp_path / "schema.json", schema.json())
    options = ["--format", "csv", "--schema", f"{tmp_path}/schema.json", "--key", "sku"]
    options += ["--on-drift", "add_columns"]
    for i, lines in enumerate(
        [["sku,price", "a,1", "a,2"], ["price,size,sku", "3,XL,a"]]
    ):
        write_lines(tmp_path / f"landing/{i}.csv", *lines)
        main(["dimension", f"{tmp_path}/landing", f"{tmp_path}/lake", *options])
    history_df = Table(spark, f"{tmp_path}/lake/history").read()
    assert collect_sorted_tuples(history_df, "price", "size", "is_current") == [
        (1, None, False),
        (2, None, False),
        (3, "XL", True),
    ]


def test_event_tasks_can_run_individually(spark, tmp_path):
    ddl = "primary_key string, event_timestamp timestamp_ntz, id bigint, name string, hash string"
    naive_timestamp = day(1).replace(tzinfo=None)
    write_parquet_file(
        tmp_path / "landing/a.parquet", ddl, [("k", naive_timestamp, 1, "a", "h")]
    )
    for task in ("ingest", "deduplicate", "history", "summary"):
        main(["events", f"{tmp_path}/landing", f"{tmp_path}/lake", "--task", task])
    assert collect_sorted_tuples(
        Table(spark, f"{tmp_path}/lake/daily_summary").read()
    ) == [(day(1).date(), 1)]


def test_maintenance_compacts_files_and_prints_expired_paths(spark, table, capsys):
    table.append(spark.range(8, numPartitions=4))
    main(["maintain", table.root.path, "--retention", "0"])
    assert table.files().count() == 1
    assert f"{table.root.path}/00000001-append" in capsys.readouterr().out.splitlines()
