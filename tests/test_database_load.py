"""Tests for the incremental database load: watermarks, recovery, lookback and schema evolution."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest

from laketier.functions.clock import ManualClock
from laketier.operators.marks import INITIAL_WATERMARK, WATERMARKS_PER_FILTER
from laketier.plans.database_load import DatabaseLoad, LayerPaths, LoadSpec, Stage
from laketier.queries.database_load import SimulatedKill
from laketier.session import run_concurrently
from laketier.sources.origins import FrameSource
from laketier.sources.parquet import write_parquet
from tests.support import (
    LARGE_INPUT_CONF,
    SimulatedCrash,
    crash,
    day,
    frame,
    make_cleanup_callback,
    settings,
    collect_sorted_tuples,
)

CHANGES_SCHEMA = "source_table string, id int, at timestamp, amount int"
SPEC = LoadSpec(
    keys=["id"],
    watermark="at",
    rules={"positive": "amount > 0"},
    summarize=lambda silver_df: silver_df.selectExpr("sum(amount) AS total"),
)
FIRST_BATCH = [
    ("a", 1, day(1), 1),
    ("a", 2, day(2), 2),
    ("a", None, day(2), 4),
    ("a", 3, None, 8),
]
SECOND_BATCH = [
    ("a", 1, day(3), 16),
    ("a", 2, day(3), -1),
    ("a", None, day(4), 32),
    ("b", 1, day(1), 64),
]


def source(spark, rows):
    return FrameSource(frame(spark, CHANGES_SCHEMA, rows).coalesce(1))


def make_database_load(spark, root, spec=SPEC, **options):
    return DatabaseLoad(spark, LayerPaths.under(str(root)), spec, **options)


def test_crash_before_any_stage_is_logged_and_recovered_on_retry(spark, tmp_path):
    def assert_recovers(failing_stage):
        root = tmp_path / failing_stage.name
        updated_source = source(spark, FIRST_BATCH + SECOND_BATCH)
        make_database_load(spark, root).run(source(spark, FIRST_BATCH))
        with pytest.raises(SimulatedCrash):
            make_database_load(spark, root).run(
                updated_source, lambda stage: stage == failing_stage and crash()
            )
        load = make_database_load(spark, root)
        load.run(updated_source)

        assert collect_sorted_tuples(load.gold.read()) == [
            (2 + 4 + 16 + 32 + 64,)
        ], failing_stage
        assert (load.raw.read().count(), load.bronze.read().count()) == (
            7,
            5,
        ), failing_stage
        log_df = load.log.table.read().where("source_table = 'a'")
        assert collect_sorted_tuples(
            log_df, "run_no", "attempt", "status", "records_processed"
        ) == [
            (1, 1, "SUCCESS", 3),
            (2, 1, "FAILED", 0),
            (2, 2, "SUCCESS", 3),
            *([(3, 1, "SUCCESS", 0)] if failing_stage > Stage.RAW else []),
        ]

    run_concurrently(spark, [partial(assert_recovers, stage) for stage in Stage])


def test_unchanged_source_loads_no_rows_and_new_columns_propagate_to_silver(
    spark, tmp_path
):
    load = make_database_load(spark, tmp_path)
    for _ in range(2):
        load.run(source(spark, FIRST_BATCH))
    assert collect_sorted_tuples(load.gold.read()) == [(7,)]
    assert collect_sorted_tuples(
        load.log.table.read(), "run_no", "records_processed", "last_watermark"
    ) == [
        (1, 3, day(2)),
        (2, 0, day(2)),
    ]
    load.run(
        FrameSource(
            frame(spark, f"{CHANGES_SCHEMA}, note string", [("a", 2, day(3), 5, "new")])
        )
    )
    assert collect_sorted_tuples(load.silver.read(), "id", "note") == [
        (None, None),
        (1, None),
        (2, "new"),
    ]


def test_lookback_captures_late_commits_without_overwriting_newer_rows(spark, tmp_path):
    spec = replace(SPEC, lookback=timedelta(days=2), last_stage=Stage.SILVER)
    load = make_database_load(spark, tmp_path, spec)
    on_time_rows = [("a", 1, day(5), 1)]
    late_rows = [("a", 1, day(4), 2), ("a", 2, day(4), 4), ("a", 3, day(3), 8)]
    for rows in (on_time_rows, on_time_rows + late_rows):
        load.run(source(spark, rows))
    assert collect_sorted_tuples(load.raw.read(), "amount") == [(1,), (2,), (4,)]
    assert collect_sorted_tuples(load.silver.read(), "id", "amount") == [(1, 1), (2, 4)]
    assert collect_sorted_tuples(load.control.read(), "last_processed_timestamp") == [
        (day(5),)
    ]


def test_per_table_watermarks_apply_beyond_pushdown_filter_limit(spark, tmp_path):
    extraction = make_database_load(spark, tmp_path).extraction
    table_count = WATERMARKS_PER_FILTER + 6
    extraction.run(source(spark, [(f"t{n}", 1, day(n), 1) for n in range(table_count)]))
    extraction.run(
        source(spark, [(f"t{n}", 1, day(10), 1) for n in range(table_count)])
    )
    appended_df = extraction.raw.read_last_appended()
    assert collect_sorted_tuples(appended_df, "source_table", "start_mark") == [
        (f"t{n}", day(n)) for n in range(10)
    ]


def test_loads_sharing_control_and_log_tables_recover_independently(spark, tmp_path):
    shared_paths = {"control": f"{tmp_path}/control", "log": f"{tmp_path}/log"}
    spec = replace(SPEC, last_stage=Stage.MARKS)
    load_a, load_b = (
        DatabaseLoad(
            spark, replace(LayerPaths.under(f"{tmp_path}/{name}"), **shared_paths), spec
        )
        for name in "ab"
    )
    with pytest.raises(SimulatedCrash):
        load_a.run(
            source(spark, FIRST_BATCH), lambda stage: stage == Stage.MARKS and crash()
        )
    load_b.run(source(spark, [("b", 1, day(9), 1)]))
    load_a.resume(source(spark, FIRST_BATCH))

    assert load_a.raw.read().count() == 3
    watermarks = collect_sorted_tuples(
        load_a.control.read(), "table_name", "last_processed_timestamp"
    )
    assert watermarks == [("a", day(2)), ("b", day(9))]
    assert collect_sorted_tuples(
        load_a.log.table.read(), "source_table", "run_no", "attempt", "status"
    ) == [
        ("a", 1, 1, "FAILED"),
        ("a", 1, 2, "SUCCESS"),
        ("b", 1, 1, "SUCCESS"),
    ]


def test_backlog_query_writes_nothing(spark, tmp_path):
    backlog_df = make_database_load(spark, tmp_path).extraction.backlog(
        source(spark, FIRST_BATCH)
    )
    assert collect_sorted_tuples(backlog_df) == [
        ("a", INITIAL_WATERMARK, 3, day(1), day(2))
    ]
    assert list(tmp_path.iterdir()) == []


def test_backfill_resumes_from_uncommitted_run(spark, tmp_path):
    change_source = source(spark, [("a", n, day(n), 1) for n in (1, 2, 3, 50)])
    interval = timedelta(days=2)
    make_database_load(spark, tmp_path).extraction.land(change_source, 1, interval)
    extraction = make_database_load(spark, tmp_path).extraction
    extraction.backfill(change_source, interval)
    assert collect_sorted_tuples(extraction.raw.read(), "id", "run_no") == [
        (1, 1),
        (2, 1),
        (3, 2),
        (50, 3),
    ]


def test_killed_run_is_completed_and_logged_before_extracting_new_rows(spark, tmp_path):
    def assert_recovers(failing_stage):
        def kill_at_stage(stage):
            if stage == failing_stage:
                raise SimulatedKill

        load = make_database_load(spark, tmp_path / failing_stage.name)
        with pytest.raises(SimulatedKill):
            make_database_load(spark, tmp_path / failing_stage.name).run(
                source(spark, FIRST_BATCH), kill_at_stage
            )
        assert not load.log.table.exists()
        load.run(source(spark, FIRST_BATCH + SECOND_BATCH))

        assert collect_sorted_tuples(load.silver.read(), "amount") == [
            (2,),
            (4,),
            (16,),
            (32,),
            (64,),
        ], failing_stage
        log_df = load.log.table.read().where("records_processed > 0")
        counts = collect_sorted_tuples(
            log_df, "run_no", "source_table", "records_processed"
        )
        assert counts == [(1, "a", 3), (2, "a", 3), (2, "b", 1)], failing_stage

    run_concurrently(
        spark, [partial(assert_recovers, stage) for stage in Stage if stage > Stage.RAW]
    )


def test_source_columns_with_reserved_names_are_prefixed(spark, tmp_path):
    ddl = f"{CHANGES_SCHEMA}, run_no int, source_run_no int, IS_VALID boolean"
    load = make_database_load(spark, tmp_path, replace(SPEC, last_stage=Stage.SILVER))
    load.run(FrameSource(frame(spark, ddl, [("a", 1, day(1), 1, 777, 5, False)])))
    columns = "run_no", "source_source_run_no", "source_run_no", "source_IS_VALID"
    assert collect_sorted_tuples(load.silver.read(), *columns) == [(1, 777, 5, False)]
    with pytest.raises(ValueError, match="source_run_no"):
        replace(SPEC, keys=["run_no"])


def test_expired_files_from_earlier_processes_are_removed(spark, tmp_path):
    for day_number in (1, 10, 20):
        clock = ManualClock(day(day_number))
        load = make_database_load(
            spark, tmp_path, clock=clock, on_expired=make_cleanup_callback(tmp_path)
        )
        load.run(source(spark, [("a", 1, day(day_number), day_number)]))
    assert not list(tmp_path.glob("[bsg]*/00000001-*"))
    assert [collect_sorted_tuples(load.gold.read(version)) for version in (2, 3)] == [
        [(10,)],
        [(20,)],
    ]
    assert load.raw.read().count() == 3


def test_backfill_reads_source_once(spark, tmp_path, either_size):
    read_calls = []

    class SpySource(FrameSource):
        def rows(self, *args):
            read_calls.append(args)
            return super().rows(*args)

    change_source = SpySource(
        source(spark, [("a", n, day(n), 1) for n in (1, 2, 3, 4, 5, 50)]).frame
    )
    extraction = make_database_load(spark, tmp_path).extraction
    extraction.backfill(change_source, timedelta(days=3))
    assert [
        run_no
        for _, run_no in collect_sorted_tuples(extraction.raw.read(), "id", "run_no")
    ] == [1, 1, 1, 2, 2, 3]
    assert len(read_calls) == 1


def test_retried_run_publishes_changes_once_and_empty_run_publishes_none(
    spark, tmp_path
):
    spec = replace(SPEC, capture_changes=True)
    load = make_database_load(spark, tmp_path, spec)
    load.run(source(spark, FIRST_BATCH))
    load.silver.rewrite = crash
    with pytest.raises(SimulatedCrash):
        load.run(source(spark, FIRST_BATCH + SECOND_BATCH))
    load = make_database_load(spark, tmp_path, spec)
    load.run(source(spark, FIRST_BATCH + SECOND_BATCH))
    changes_df = load.changes(load.silver, from_version=2)
    assert collect_sorted_tuples(
        changes_df, "commit_version", "change_type", "amount"
    ) == [
        (2, "insert", 32),
        (2, "insert", 64),
        (2, "update_postimage", 16),
        (2, "update_preimage", 1),
    ]


def test_rebuild_applies_new_rules_to_all_runs_and_incremental_load_continues(
    spark, tmp_path
):
    spec = replace(SPEC, lookback=timedelta(days=2), last_stage=Stage.GOLD)
    stale_rows = [("a", 2, day(2.5), 128)]
    for rows in (
        FIRST_BATCH,
        FIRST_BATCH + SECOND_BATCH,
        FIRST_BATCH + SECOND_BATCH + stale_rows,
    ):
        make_database_load(spark, tmp_path, replace(spec, rules={})).run(
            source(spark, rows)
        )
    load = make_database_load(spark, tmp_path, spec)
    assert collect_sorted_tuples(load.gold.read()) == [(-1 + 4 + 16 + 32 + 64,)]
    load.rebuild()
    assert collect_sorted_tuples(load.gold.read()) == [(2 + 4 + 16 + 32 + 64,)]
    load.run(source(spark, FIRST_BATCH + SECOND_BATCH + [("a", 9, day(9), 256)]))
    assert collect_sorted_tuples(load.gold.read()) == [(2 + 4 + 16 + 32 + 64 + 256,)]


def test_rebuild_scales_sort_partitions_with_raw_table_size(
    spark, tmp_path, monkeypatch
):
    load = make_database_load(spark, tmp_path)
    rows = [
        ("a", key, day(day_number), day_number)
        for key in range(600)
        for day_number in (1, 2)
    ]
    load.extraction.run(source(spark, rows))
    ((_, raw_bytes),) = collect_sorted_tuples(load.raw.files())
    partition_counts = []

    def write_spy(df, *args, **kwargs):
        partition_counts.append(
            len(set(collect_sorted_tuples(df, "spark_partition_id()")))
        )
        write_parquet(df, *args, **kwargs)

    monkeypatch.setattr("laketier.sizing._SORT_TASK_BYTES", raw_bytes // 20)
    monkeypatch.setattr("laketier.sources.scratch.write_parquet", write_spy)
    with settings(spark, LARGE_INPUT_CONF):
        load.rebuild()
    assert partition_counts[0] >= 20
    assert collect_sorted_tuples(load.silver.read(), "id", "amount") == [
        (key, 2) for key in range(600)
    ]


def test_interrupted_rebuild_resumes_and_publishes_changes_once(spark, tmp_path):
    spec = replace(SPEC, capture_changes=True, last_stage=Stage.SILVER)
    second_run_rows = (
        FIRST_BATCH
        + SECOND_BATCH
        + [("a", 7, day(3), -7)]
        + [("a", None, day(3), -5)] * 2
    )
    for rows in (FIRST_BATCH, second_run_rows):
        make_database_load(spark, tmp_path, replace(spec, rules={})).run(
            source(spark, rows)
        )
    load = make_database_load(spark, tmp_path, spec)
    load.silver.replace = crash
    with pytest.raises(SimulatedCrash):
        load.rebuild()
    load = make_database_load(spark, tmp_path, spec)
    load.run(source(spark, second_run_rows + [("a", 9, day(9), 256)]))
    changes_df = load.changes(load.silver, from_version=3)
    assert collect_sorted_tuples(
        changes_df, "commit_version", "change_type", "amount"
    ) == [
        (3, "delete", -7),
        (3, "delete", -5),
        (3, "delete", -5),
        (3, "update_postimage", 2),
        (3, "update_preimage", -1),
        (4, "insert", 256),
    ]


def test_rebuild_fails_while_run_has_unpublished_changes(spark, tmp_path):
    load = make_database_load(spark, tmp_path, replace(SPEC, capture_changes=True))
    load.extraction.run(source(spark, FIRST_BATCH))
    with pytest.raises(ValueError, match="resume"):
        load.rebuild()
