"""Tests for streaming file ingestion under schema drift. The malformed lines are synthetic."""

import json
import os
import uuid

import pytest
from pyspark.sql.types import LongType, StringType, StructType

from laketier.operators.drift import conform_json, promote_rescued, sent_name
from laketier.operators.history import DimensionSpec
from laketier.plans.dimension_load import load_dimension
from laketier.sources.table import Table
from laketier.streaming.ingest import (
    FILE_FORMATS,
    IngestSource,
    SchemaDriftPolicy,
    SchemaDriftError,
)
from tests.support import (
    day,
    frame,
    write_lines,
    write_parquet_file,
    settings,
    collect_sorted_tuples,
)

SCHEMA = StructType().add("id", LongType()).add("name", StringType())


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def ingest(spark, tmp_path, landing, table):
    """Return a function that runs the stream from on-disk state only, as a new process would."""

    def run_ingest(file_format, on_drift=SchemaDriftPolicy.RESCUE, malformed=None):
        ingest_source = IngestSource.from_folder(
            spark, str(landing), file_format, SCHEMA, on_drift
        )
        ingest_source.drain(table.append, f"{tmp_path}/checkpoint", malformed)

    return run_ingest


def write_record(path, file_format, **record):
    if file_format == "json":
        write_lines(path, json.dumps(record))
    elif file_format == "csv":
        write_lines(path, ",".join(record), ",".join(record.values()))
    else:
        write_parquet_file(
            path, ", ".join(f"`{name}` string" for name in record), [record.values()]
        )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_type_mismatches_and_unknown_columns_are_rescued(
    ingest, landing, table, file_format
):
    write_record(landing / "plain", file_format, name="a", id="1")
    write_record(landing / "odd [1] %20{x}*", file_format, id="C-2", phone="555")
    ingest(file_format)
    assert collect_sorted_tuples(table.read(), "id", "name", "rescued_data") == [
        (None, None, '{"id":"C-2","phone":"555"}'),
        (1, "a", None),
    ]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_added_columns_persist_across_restarts_without_name_collisions(
    ingest, landing, table, file_format
):
    for index, extra_fields in enumerate(
        [{}, {"row_id": "x", "a.b": "y"}, {"a.b": "z"}]
    ):
        write_record(landing / str(index), file_format, id=str(index), **extra_fields)
        ingest(file_format, SchemaDriftPolicy.ADD_COLUMNS)
    assert collect_sorted_tuples(
        table.read(), "id", "row_id_", "a_b", "rescued_data"
    ) == [
        (0, None, None, None),
        (1, "x", "y", None),
        (2, None, "z", None),
    ]
    assert sent_name(table.read().schema["a_b"]) == "a.b"


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_fail_policy_rejects_all_pending_files_on_every_attempt(
    ingest, landing, table, file_format
):
    write_record(landing / "1", file_format, id="1")
    ingest(file_format, SchemaDriftPolicy.FAIL)
    write_record(landing / "2", file_format, id="2")
    write_record(landing / "3", file_format, id="3", phone="555", fax="556")
    for _ in range(2):
        with pytest.raises(SchemaDriftError, match="fax, phone"):
            ingest(file_format, SchemaDriftPolicy.FAIL)
    assert collect_sorted_tuples(table.read(), "id") == [(1,)]


def test_malformed_lines_are_quarantined_with_source_file(
    spark, ingest, landing, table, tmp_path
):
    quarantine_table = Table(spark, f"{tmp_path}/malformed")
    write_lines(landing / "a.json", '{"id": 1}', '{"id": 2', "", '{"id": 3} {"id": 4}')
    ingest("json", malformed=quarantine_table)
    assert collect_sorted_tuples(table.read(), "id") == [(1,)]
    assert collect_sorted_tuples(
        quarantine_table.read(), "raw_line", "substring_index(source_file, '/', -1)"
    ) == [
        ("", "a.json"),
        ('{"id": 2', "a.json"),
        ('{"id": 3} {"id": 4}', "a.json"),
    ]


def test_every_split_of_large_csv_uses_its_file_header(spark, ingest, landing, table):
    write_lines(landing / "a.csv", "id,name", *(f"{n},a" for n in range(500)))
    write_lines(landing / "b.csv", "NAME,id", *(f"b,{n}" for n in range(500)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        ingest("csv")
    rows_in_file_order = collect_sorted_tuples(table.read(), "name", "row_id", "id")
    assert [(name, n) for name, _, n in rows_in_file_order] == [
        (x, n) for x in "ab" for n in range(500)
    ]


def test_only_lossless_casts_are_applied_across_many_parquet_files(
    ingest, landing, table
):
    for index in range(40):
        write_parquet_file(landing / f"int-{index}", "id int", [(1,)])
    write_parquet_file(
        landing / "double", "id double, name int", [(2.0, None), (2.5, 7)]
    )
    ingest("parquet")
    assert collect_sorted_tuples(
        table.read().groupBy("id", "rescued_data").count()
    ) == [
        (None, '{"id":2.5,"name":7}', 1),
        (1, None, 40),
        (2, None, 1),
    ]


def test_restored_file_with_old_modification_time_is_ingested(ingest, landing, table):
    write_record(landing / "new", "json", id="1")
    ingest("json")
    write_record(landing / "restored", "json", id="2")
    os.utime(landing / "restored", (day(1).timestamp(), day(1).timestamp()))
    ingest("json")
    assert collect_sorted_tuples(table.read().where("id = 2"), "landed_at") == [
        (day(1),)
    ]


def test_promoting_rescued_field_is_idempotent(spark):
    lines = [
        ('{"id": 1, "points": "5", "box": {"a": [1]}}',),
        ('{"points": "n/a"}',),
        ("junk",),
    ]
    points_schema = StructType().add("points", LongType())
    promoted_df = promote_rescued(
        conform_json(frame(spark, "raw_line string", lines), SCHEMA), points_schema
    )
    assert collect_sorted_tuples(promoted_df, "points", "rescued_data") == [
        (None, "junk"),
        (None, '{"points":"n/a"}'),
        (5, '{"box":{"a":[1]}}'),
    ]
    assert collect_sorted_tuples(
        promote_rescued(promoted_df, points_schema)
    ) == collect_sorted_tuples(promoted_df)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_fail_policy_writes_nothing_when_later_batch_has_schema_drift(
    ingest, landing, table, monkeypatch, file_format
):
    monkeypatch.setattr("laketier.streaming.landing.FILES_PER_BATCH", 2)
    monkeypatch.setattr("laketier.streaming.ingest.MAX_COLUMNS", 2)
    for index, extra_fields in enumerate([{}, {}, {"x": "1", "y": "2", "z": "3"}]):
        write_record(landing / str(index), file_format, id=str(index), **extra_fields)
        os.utime(landing / str(index), (0, day(index + 1).timestamp()))
    with pytest.raises(SchemaDriftError, match="x, y"):
        ingest(file_format, SchemaDriftPolicy.FAIL)
    assert not table.exists()


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_batch_and_split_sizes_do_not_affect_versions_or_surrogate_keys(
    spark, landing, tmp_path, monkeypatch, file_format
):
    templates = {
        "json": ([], '{{"id": 1, "name": "{}"}}'),
        "csv": (["id,name"], "1,{}"),
    }
    (header, line_template), dimension_spec = templates[file_format], DimensionSpec(
        ["id"]
    )
    for name, row_count in (("a", 90), ("b", 60)):
        write_lines(
            landing / name,
            *header,
            *(line_template.format(f"{name}{n}") for n in range(row_count)),
        )
        os.utime(landing / name, (0, day(1).timestamp()))

    def load_history(files_per_batch, split_bytes):
        monkeypatch.setattr(
            "laketier.streaming.landing.FILES_PER_BATCH", files_per_batch
        )
        paths = str(landing), f"{tmp_path}/{files_per_batch}"
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            table = load_dimension(
                spark, *paths, file_format, schema=SCHEMA, dimension=dimension_spec
            )
        return collect_sorted_tuples(
            table.read(), "is_current", "name", "surrogate_key"
        )

    single_batch_history = load_history(10, "1m")
    assert single_batch_history[-1][:2] == (True, "b59")
    assert load_history(1, "200") == single_batch_history


def test_rescued_numeric_literals_are_preserved_verbatim(spark):
    json_fields = (
        f'"a":{"1234567890" * 4},"b":[1e400,{{"c":-1e-400}}],"d":12.0,"e":"7 \\" -8"'
    )
    raw_df = frame(
        spark, "raw_line string", [(f'{{"id": 1, "points": 5, {json_fields}}}',)]
    )
    promoted_df = promote_rescued(
        conform_json(raw_df, SCHEMA), StructType().add("points", "long")
    )
    assert collect_sorted_tuples(promoted_df, "id", "points", "rescued_data") == [
        (1, 5, f"{{{json_fields}}}")
    ]


def test_json_column_types_are_inferred_from_majority_of_initial_values(
    ingest, landing, table
):
    write_lines(
        landing / "1",
        '{"n": 1, "x": 1, "Name": "a"}',
        '{"n": 2, "x": 2.5}',
        '{"n": "3"}',
    )
    ingest("json", SchemaDriftPolicy.ADD_COLUMNS)
    write_lines(landing / "2", '{"n": 4.5, "x": 1e400, "N": 5, "box": [1]}')
    ingest("json", SchemaDriftPolicy.ADD_COLUMNS)
    assert collect_sorted_tuples(
        table.read(), "n", "x", "to_json(box)", "rescued_data"
    ) == [
        (None, None, None, '{"n":"3"}'),
        (None, None, "[1]", '{"N":5,"n":4.5,"x":1e400}'),
        (1, 1.0, None, '{"Name":"a"}'),
        (2, 2.5, None, None),
    ]


def test_corrupt_files_are_quarantined_once_on_spark_only_filesystem(
    spark, tmp_path, table
):
    quarantine_table = Table(spark, f"{tmp_path}/unreadable")
    landing_dir = tmp_path / "inbox"
    mount_conf = {
        f"fs.viewfs.mounttable.{(mount_table := uuid.uuid4().hex)}.link./in": f"file://{tmp_path}"
    }
    write_lines(landing_dir / "junk", "not Parquet at all")
    with settings(spark, mount_conf):
        ingest_source = IngestSource.from_folder(
            spark, f"viewfs://{mount_table}/in/inbox", "parquet", SCHEMA
        )
        for index in range(2):
            ingest_source.drain(
                table.append, f"{tmp_path}/checkpoint", quarantine_table
            )
            write_record(landing_dir / f"sound-{index}", "parquet", id=str(index))
            (landing_dir / f"cut-{index}").write_bytes(
                (landing_dir / f"sound-{index}").read_bytes()[:-20]
            )
    assert collect_sorted_tuples(table.read(), "id") == [(0,)]
    columns = (
        "substring_index(source_file, '/', -1)",
        "error LIKE '%not a Parquet file%'",
    )
    assert collect_sorted_tuples(quarantine_table.read(), *columns) == [
        ("cut-0", True),
        ("junk", True),
    ]


def test_truncated_file_is_quarantined_regardless_of_trailing_bytes(
    spark, tmp_path, landing, table
):
    quarantine_table = Table(spark, f"{tmp_path}/unreadable")
    write_record(landing / "sound", "parquet", id="1")
    # Synthetic trailing bytes that decode to footer lengths of 0 bytes, 2 GB and 4 GB.
    for byte in (0x00, 0x7F, 0xFF):
        prefix = (landing / "sound").read_bytes()[:40]
        (landing / f"cut-{byte:02x}").write_bytes(prefix + bytes([byte]) * 8)
    ingest_source = IngestSource.from_folder(spark, str(landing), "parquet", SCHEMA)
    ingest_source.drain(table.append, f"{tmp_path}/checkpoint", quarantine_table)
    assert collect_sorted_tuples(table.read(), "id") == [(1,)]
    file_names = collect_sorted_tuples(
        quarantine_table.read(), "substring_index(source_file, '/', -1)"
    )
    assert file_names == [("cut-00",), ("cut-7f",), ("cut-ff",)]
