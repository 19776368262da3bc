"""Tests for table storage: atomic writes, idempotency, schema evolution and partial rewrites."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from laketier.plans.erasure import erase
from laketier.plans.maintenance import compact, maintain
from laketier.sources.parquet import read_merged
from laketier.sources.scratch import materialize, scratch_scope
from laketier.sources.table import Batch, Table
from laketier.streaming.follower import AppendConsumer
from tests.support import (
    frame,
    write_parquet_file,
    make_cleanup_callback,
    collect_sorted_tuples,
)


def test_reading_missing_table_fails_and_creates_nothing(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert not table.exists()
    assert not Path(table.root.path).exists()


def test_append_evolves_schema_without_rewriting_existing_files(spark, table):
    table.append(
        frame(spark, "id int, box struct<a int>, old string", [(1, {"a": 1}, "x")])
    )
    files_before = collect_sorted_tuples(table.files())
    table.append(
        frame(
            spark, "new string, box struct<b int>, id bigint", [("y", {"b": 2}, 2**40)]
        )
    )
    assert collect_sorted_tuples(
        table.read(), "id", "box.a", "box.b", "old", "new"
    ) == [
        (1, 1, None, "x", None),
        (2**40, None, 2, None, "y"),
    ]
    assert set(files_before) < set(collect_sorted_tuples(table.files()))


def test_append_rejects_incompatible_type_change(spark, table):
    table.append(frame(spark, "id bigint", [(1,)]))
    with pytest.raises(TypeError):
        table.append(frame(spark, "id double", [(1.5,)]))
    assert collect_sorted_tuples(table.read()) == [(1,)]


def test_batch_append_is_idempotent_per_writer(spark, table):
    df = frame(spark, "id int", [(1,)])
    table.append(df, Batch("a", 0))
    reopened = Table(spark, table.root.path)
    reopened.append(df, Batch("a", 0))
    reopened.append(df, Batch("b", 0))
    assert table.read().count() == 2


def test_table_supports_self_overwrite_and_time_travel(spark, table):
    table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert collect_sorted_tuples(table.read()) == [(10,), (11,)]
    assert collect_sorted_tuples(table.read(version=1)) == [(0,), (1,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(8).selectExpr("IF(id < 7, id, raise_error('broken')) AS id")
        )
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]


def test_rewrite_fails_on_concurrent_write_conflict(spark, table):
    table.replace(spark.range(1))

    def simulate_concurrent_append(df):
        Table(spark, table.root.path).append(spark.range(5, 6))
        return df

    with pytest.raises(RuntimeError, match="another writer"):
        table.rewrite(simulate_concurrent_append)
    assert collect_sorted_tuples(table.read()) == [(0,), (5,)]


def test_update_rewrites_only_affected_files(spark, tmp_path, as_if_large):
    table = Table(spark, f"{tmp_path}/odd name %41", split_by="group")
    rows = [(None, 0), ("", 0), ("a/b c%", 0), ("z", 0)]
    table.append(frame(spark, "group string, hits int", rows))
    files_before = set(collect_sorted_tuples(table.files()))
    is_match = col("group") == "a/b c%"
    for _ in range(2):
        table.update(
            lambda df: df.withColumn("hits", col("hits") + 1),
            lambda df: df.where(is_match),
        )
    assert collect_sorted_tuples(table.read()) == [
        (None, 0),
        ("", 0),
        ("a/b c%", 2),
        ("z", 0),
    ]
    assert len(files_before & set(collect_sorted_tuples(table.files()))) == 3
    assert table.version().file_count == 4


def test_consumer_reads_appends_and_ignores_rewrites(spark, table, tmp_path):
    replica = Table(spark, f"{tmp_path}/copy")
    for start in (0, 2):
        table.append(spark.range(start, start + 2, numPartitions=2))
        assert compact(table)
        AppendConsumer(table, f"{tmp_path}/checkpoint").drain(replica.append)
    assert collect_sorted_tuples(replica.read()) == [(0,), (1,), (2,), (3,)]
    assert collect_sorted_tuples(table.read_appended(after_version=1)) == [(2,), (3,)]


def test_materialized_files_stay_in_checkpoint_dir_until_scope_exits(spark):
    with scratch_scope():
        materialized = materialize(spark.range(3, numPartitions=1))
        (file,) = (
            Path(uri.removeprefix("file://")) for uri in materialized.inputFiles()
        )
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert file.exists()
    assert not file.exists()


def test_consumer_raises_if_unread_appends_have_expired(spark, table, tmp_path):
    replica = Table(spark, f"{tmp_path}/copy")
    active_consumer, lagging_consumer = (
        AppendConsumer(table, f"{tmp_path}/{name}") for name in ("eager", "lagging")
    )
    table.append(spark.range(5))
    lagging_consumer.drain(lambda df, batch: None)
    for _ in range(2):
        table.append(spark.range(5))
        active_consumer.drain(replica.append)
        maintain(table, retention=timedelta())
    assert replica.read().count() == table.read().count() == 15
    with pytest.raises(LookupError):
        lagging_consumer.drain(replica.append)


def test_consumer_splits_backlog_at_append_boundaries(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("laketier.streaming.landing.FILES_PER_BATCH", 2)
    for start in (0, 3):
        table.append(spark.range(start, start + 3, numPartitions=3))
    batches = []
    AppendConsumer(table, f"{tmp_path}/checkpoint").drain(
        lambda df, _: batches.append(collect_sorted_tuples(df))
    )
    assert batches == [[(0,), (1,), (2,)], [(3,), (4,), (5,)], []]


def test_read_merges_nested_schemas_across_files(spark, tmp_path):
    ddl = "box struct<a int>, list array<struct<b int>>"
    write_parquet_file(tmp_path / "a", ddl, [({"a": 1}, [{"b": 2}])])
    write_parquet_file(
        tmp_path / "sub/b", "new int, box struct<c int>", [(3, {"c": 4})]
    )
    merged = collect_sorted_tuples(
        read_merged(spark, str(tmp_path)), "box.a", "box.c", "list.b", "new"
    )
    assert merged == [(None, 4, None, 3), (1, None, [2], None)]


@pytest.mark.parametrize(
    ("unlink", "left"), [(False, [None, 2]), (True, [None, None, None, 2])]
)
def test_erasure_removes_subject_from_all_files_and_versions(
    spark, table, tmp_path, either_size, unlink, left
):
    table.append(frame(spark, "owner int", [(1,), (3,)]))
    table.replace(frame(spark, "owner int", [(1,), (1,), (2,), (None,)]))
    subjects = frame(spark, "id int", [(1,), (1,), (3,), (None,)])
    for erased_count in (2, 0):
        receipt = erase(
            Table(spark, table.root.path),
            "owner",
            subjects,
            make_cleanup_callback(tmp_path),
            unlink,
        )
        assert collect_sorted_tuples(receipt) == [(1, erased_count, 0), (3, 0, 0)]
        rows_on_disk = read_merged(spark, table.root.path)
        assert (
            collect_sorted_tuples(rows_on_disk)
            == collect_sorted_tuples(table.read())
            == list(zip(left))
        )
