"""Tests for compaction, file sizing and retention on real files, with scaled-down size thresholds."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyarrow import parquet

from laketier.functions.clock import ManualClock
from laketier.operators.file_listing import FileSizeThresholds, sweep_expired
from laketier.plans.event_job import EventJob
from laketier.plans.maintenance import auto_compact, compact, expire_versions
from laketier.sources.parquet import write_parquet
from laketier.sources.sized import partition_by_file_size, folder_sizes, write_sized
from laketier.sources.table import Batch, Table
from laketier.streaming.handlers import BATCHES_PER_COMPACTION, with_compaction
from tests.support import (
    SimulatedCrash,
    crash,
    day,
    frame,
    get_query_plan,
    settings,
    collect_sorted_tuples,
)

FILE_SIZES = FileSizeThresholds(small=100_000, largest=200_000)


def make_incompressible_df(spark, row_count, files):
    """Return a DataFrame of nearly incompressible rows of about 70 bytes each."""
    return spark.range(row_count, numPartitions=files).selectExpr(
        "id", "sha2(string(id), 256) AS text"
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of each table write, oldest first."""
    plans = []

    def write_spy(df, *args, **kwargs):
        plans.append(get_query_plan(df))
        write_parquet(df, *args, **kwargs)

    monkeypatch.setattr("laketier.sources.table.write_parquet", write_spy)
    return plans


def test_compaction_merges_small_files_and_skips_large_files(spark, table):
    table.append(make_incompressible_df(spark, 2_000, files=1))
    ((large_file, _),) = collect_sorted_tuples(table.files())
    table.append(make_incompressible_df(spark, 8_000, files=24))
    rows_before = collect_sorted_tuples(table.read())

    assert compact(table, FILE_SIZES)
    sizes = dict(collect_sorted_tuples(table.files()))
    assert sizes.pop(large_file) >= FILE_SIZES.small
    assert max(sizes.values()) <= FILE_SIZES.largest
    assert len(sizes) <= sum(sizes.values()) // FILE_SIZES.small + 1
    assert collect_sorted_tuples(table.read()) == rows_before
    assert not compact(table, FILE_SIZES)


def test_compaction_preserves_partition_boundaries(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table", split_by="is_even")
    table.append(
        make_incompressible_df(spark, 8_000, files=12).selectExpr(
            "*", "id % 2 = 0 AS is_even"
        )
    )
    assert compact(Table(spark, table.root.path), FILE_SIZES)
    assert not compact(table, FILE_SIZES)
    df = table.read_with_files()
    assert (
        df.select("data_file", "is_even").distinct().count()
        == table.files().count()
        < 8
    )
    assert df.count() == 8_000


def test_compaction_does_not_sort_by_partition_column(
    spark, table, as_if_large, monkeypatch
):
    table = Table(spark, table.root.path, split_by="is_even")
    partition_by_args = []
    table.append(
        make_incompressible_df(spark, 100, files=3).selectExpr(
            "*", "id % 2 = 0 AS is_even"
        )
    )

    def write_spy(df, path, partition_by=None, *args, **kwargs):
        partition_by_args.append(partition_by)
        write_parquet(df, path, partition_by, *args, **kwargs)

    monkeypatch.setattr("laketier.sources.table.write_parquet", write_spy)
    assert compact(table)
    assert partition_by_args == [None, None]
    assert table.version().file_count == 2
    in_correct_partition = "contains(data_file, concat('/split=', is_even, '/'))"
    assert table.read_with_files().where(in_correct_partition).count() == 100


def test_compaction_skips_table_with_one_small_file_per_partition(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table", split_by="is_even")
    table.append(
        make_incompressible_df(spark, 10, files=1).selectExpr(
            "*", "id % 2 = 0 AS is_even"
        )
    )
    assert not compact(table)


def test_compaction_uses_multiple_rewrites_above_file_limit(spark, table, monkeypatch):
    monkeypatch.setattr("laketier.plans.maintenance.FILES_PER_REWRITE", 4)
    table.append(make_incompressible_df(spark, 100, files=10))
    assert compact(table)
    assert (
        table.version().number,
        table.version().file_count,
        table.read().count(),
    ) == (4, 3, 100)


def test_interrupted_compaction_keeps_original_files_active(spark, table):
    table.append(make_incompressible_df(spark, 100, files=4))
    files_before = collect_sorted_tuples(table.files())
    with pytest.raises(SimulatedCrash):
        compact(Table(spark, table.root.path, clock=crash))
    assert collect_sorted_tuples(table.files()) == files_before
    assert table.unfinished() == []


def test_auto_compaction_triggers_at_sixteen_small_files(spark, table):
    table.append(make_incompressible_df(spark, 15, files=15))
    assert not auto_compact(table)
    table.append(make_incompressible_df(spark, 1, files=1))
    assert auto_compact(table)
    assert (table.files().count(), table.read().count()) == (1, 16)


def test_unsorted_table_is_compacted_without_sort_or_shuffle(
    spark, table, written_plans
):
    table.append(make_incompressible_df(spark, 9_000, files=17))
    assert auto_compact(table, FILE_SIZES)
    assert "Sort" not in written_plans[-1] and "Exchange" not in written_plans[-1]
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        make_incompressible_df(spark, 9_000, files=1)
    )
    files = [
        file
        for _, file in collect_sorted_tuples(table.read_with_files(), "id", "data_file")
    ]
    assert files == sorted(files) and 1 < len(set(files)) < 6


def test_compaction_balances_skewed_file_sizes(spark, tmp_path, written_plans):
    table = Table(spark, f"{tmp_path}/a table")
    df = make_incompressible_df(spark, 9_000, files=1).selectExpr(
        "*", "concat('a/', int(sqrt(id / 20))) AS name"
    )
    table.append(df, apart="name")
    assert compact(table, FILE_SIZES)
    assert "Sort" not in written_plans[-1]
    assert all(
        FILE_SIZES.small <= size <= FILE_SIZES.largest
        for _, size in collect_sorted_tuples(table.files())
    )
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(df)


def test_compaction_splits_near_threshold_files_to_reach_target_size(
    spark, table, written_plans
):
    table.replace(make_incompressible_df(spark, 14_000, files=10))
    assert compact(table, FILE_SIZES)
    assert "Exchange" not in written_plans[-1]
    assert all(
        FILE_SIZES.small <= size <= FILE_SIZES.largest
        for _, size in collect_sorted_tuples(table.files())
    )
    assert collect_sorted_tuples(table.read(2)) == collect_sorted_tuples(table.read(1))


def test_partition_by_file_size_avoids_aggregation_and_shuffle(
    spark, table, monkeypatch
):
    table.append(make_incompressible_df(spark, 900, files=10))
    df, plans = table.read(), []
    original_collect = type(df).collect

    def collect_spy(result_df):
        plans.append(get_query_plan(result_df))
        return original_collect(result_df)

    with monkeypatch.context() as patch:
        patch.setattr(type(df), "collect", collect_spy)
        partitioned_df = partition_by_file_size(df, 3)
    assert plans and not any(
        "Aggregate" in plan or "Exchange" in plan for plan in plans
    )
    assert collect_sorted_tuples(partitioned_df) == collect_sorted_tuples(df)
    row_counts = Counter(
        collect_sorted_tuples(partitioned_df, "spark_partition_id()")
    ).values()
    assert len(row_counts) == 3 and all(
        290 <= row_count <= 310 for row_count in row_counts
    )


@pytest.mark.parametrize("rows", [2_000, 6_000], ids=["one file", "several files"])
def test_compaction_avoids_sorting_whole_file_in_one_task(
    spark, table, written_plans, rows
):
    table = Table(spark, table.root.path, sorted_by=["text"])
    table.append(make_incompressible_df(spark, rows, files=12))
    assert compact(table, FILE_SIZES)
    assert "Sort" not in written_plans[-1]
    rows_in_file_order = collect_sorted_tuples(
        table.read(), "_metadata.file_path", "_metadata.row_index", "text", "id"
    )
    assert [row[2:] for row in rows_in_file_order] == collect_sorted_tuples(
        table.read(1), "text", "id"
    )


def test_stream_periodically_compacts_and_sorts_table(spark, table):
    table = Table(spark, table.root.path, sorted_by=["text"])
    append = with_compaction(table, table.append)
    for batch_id, expected_file_count in (
        (BATCHES_PER_COMPACTION - 2, 3),
        (BATCHES_PER_COMPACTION - 1, 1),
    ):
        append(make_incompressible_df(spark, 9, files=3), Batch("stream", batch_id))
        assert table.version().file_count == expected_file_count
    texts = [row.text for row in table.read().collect()]
    assert texts == sorted(texts)


@pytest.mark.parametrize("chosen", [None, "gzip"])
def test_event_layers_use_zstd_unless_session_sets_codec(spark, tmp_path, chosen):
    job = EventJob(spark, f"{tmp_path}/landing", str(tmp_path))
    with settings(
        spark, {"spark.sql.parquet.compression.codec": chosen} if chosen else {}
    ):
        for table in (job.bronze, job.silver, job.history):
            table.append(
                make_incompressible_df(spark, 10, files=2).selectExpr(
                    "*", "true AS is_current"
                )
            )
            assert compact(table)
    footers = map(parquet.read_metadata, tmp_path.rglob("part-*.parquet"))
    codecs = {footer.row_group(0).column(0).compression.lower() for footer in footers}
    assert codecs == {chosen or "zstd"}


def test_write_sized_splits_large_partitions_and_coalesces_small_ones(spark, tmp_path):
    df = make_incompressible_df(spark, 20_000, files=16).selectExpr(
        "*", "IF(id % 500 = 0, 'few', 'many') AS kind"
    )
    write_sized(df, f"{tmp_path}/out", "kind", ["id"], FILE_SIZES.largest)
    stats_df = folder_sizes(spark.read.parquet(f"{tmp_path}/out"), "kind")
    small_partition, large_partition = stats_df.orderBy("kind").collect()
    assert (
        small_partition.row_count,
        small_partition.file_count,
        large_partition.row_count,
    ) == (40, 1, 19_960)
    assert (
        1
        < large_partition.file_count
        <= large_partition.total_bytes // FILE_SIZES.small + 1
    )
    assert large_partition.largest_bytes <= 1.25 * FILE_SIZES.largest


def test_retention_period_starts_when_version_is_superseded(spark, tmp_path):
    clock = ManualClock(day(1))
    table = Table(spark, f"{tmp_path}/table", clock=clock)
    for day_number in (1, 10):
        clock.now = day(day_number)
        table.replace(spark.range(day_number))

    clock.now = day(17)
    expire_versions(table)
    assert table.read(1).count() == 1

    clock.now += timedelta(microseconds=1)
    assert expire_versions(table) == []
    assert not list(tmp_path.glob("table/00000001-*"))
    with pytest.raises(LookupError):
        table.read(1)

    clock.now = day(400)
    expire_versions(table)
    assert table.read().count() == 10


def test_expired_paths_from_other_runs_are_reported_but_not_deleted(spark, tmp_path):
    previous_run_table = Table(spark, f"{tmp_path}/table", clock=ManualClock(day(1)))
    previous_run_table.append(spark.range(1))
    previous_run_table.replace(spark.range(2))
    previous_run_table.append(spark.range(3))
    (tmp_path / "table/_staging/killed").mkdir()

    reported_paths = []
    expired_paths = expire_versions(
        Table(spark, f"{tmp_path}/table"), on_expired=reported_paths.append
    )
    assert [path.removeprefix(f"{tmp_path}/table/") for path in expired_paths] == [
        "_staging/killed",
        "00000001-append/_version.json",
        "00000002-update/_version.json",
        "00000001-append",
    ]
    assert reported_paths == expired_paths
    assert all(Path(path).exists() for path in expired_paths)


def test_sweep_invokes_callback_only_for_expired_files(spark, tmp_path):
    listing_df = frame(
        spark,
        "file_path string, is_committed boolean, modified_at timestamp, superseded_at timestamp",
        [
            (f"{tmp_path}/live", True, day(-90), None),
            (f"{tmp_path}/on_the_limit", True, day(1), day(13)),
            (f"{tmp_path}/superseded", True, day(1), day(12)),
            (f"{tmp_path}/uncommitted", False, day(12), None),
        ],
    ).selectExpr("*", "'t' AS table_path", "1L AS size_bytes")
    sweep_expired(listing_df, day(20), on_expired=lambda path: Path(path).touch())
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "superseded",
        "uncommitted",
    ]
