"""Tests for the event job and stream handlers: late data, restarts, replays and retractions."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from laketier.operators import history
from laketier.plans.event_job import EventJob, EventSpec
from laketier.plans.maintenance import maintain
from laketier.streaming import handlers
from laketier.streaming.dedup import deduplicate_within_watermark
from laketier.streaming.feed import Feed
from laketier.streaming.ingest import SchemaDriftPolicy, SchemaDriftError
from laketier.streaming.landing import parquet_rows
from tests.support import (
    SimulatedCrash,
    crash,
    day,
    frame,
    write_parquet_file,
    collect_sorted_tuples,
)

EVENTS_SCHEMA = (
    "primary_key string, event_timestamp timestamp, id bigint, name string, hash string"
)


def make_event(number, value):
    return (f"k{number}", day(number), 1, value, value)


def versions(job):
    return collect_sorted_tuples(
        job.history.read(), "day(start_date)", "day(end_date)", "hash"
    )


@pytest.fixture
def job(spark, tmp_path):
    return EventJob(spark, f"{tmp_path}/landing", f"{tmp_path}/target")


@pytest.fixture
def land(tmp_path):
    return lambda file_name, *rows: write_parquet_file(
        tmp_path / "landing" / file_name, EVENTS_SCHEMA, rows
    )


def test_silver_resync_recovers_appends_that_expired_before_processing(
    job, land, either_size
):
    land("first", make_event(1, "A"))
    job.run()
    land("missed", make_event(1, "ignored copy"), make_event(2, "B"))
    job.ingest()
    maintain(job.bronze, retention=timedelta())
    with pytest.raises(LookupError):
        job.run()

    for _ in range(2):
        job.resynchronize()
    land("later", make_event(2, "ignored copy"), make_event(3, "C"))
    job.run()
    assert collect_sorted_tuples(job.silver.read(), "hash") == [("A",), ("B",), ("C",)]
    assert versions(job) == [(1, 2, "A"), (2, 3, "B"), (3, None, "C")]


def test_late_event_splits_version_until_retracted(job, land, either_size):
    land("first", make_event(1, "A"), make_event(5, "A"), make_event(7, "C"))
    job.run()
    assert versions(job) == [(1, 7, "A"), (7, None, "C")]

    land(
        "bad", make_event(3, "B"), make_event(5, "ignored copy"), make_event(8, "wrong")
    )
    job.run()
    assert versions(job) == [
        (1, 3, "A"),
        (3, 5, "B"),
        (5, 7, "A"),
        (7, 8, "C"),
        (8, None, "wrong"),
    ]

    land("correction", make_event(8, "D"))
    job.run()
    for _ in range(2):
        job.withdraw(col("source_file").endswith("/bad"))
        assert versions(job) == [(1, 7, "A"), (7, 8, "C"), (8, None, "D")]
        assert (job.bronze.read().count(), job.silver.read().count()) == (4, 4)


def test_retracted_rows_do_not_propagate_to_lagging_layers(job, land):
    land("first", make_event(1, "A"))
    job.run()
    land("bad", make_event(2, "B"))
    land("good", make_event(3, "C"))
    job.ingest()
    job.withdraw(col("source_file").endswith("/bad"))
    job.run()
    assert collect_sorted_tuples(job.silver.read(), "hash") == [("A",), ("C",)]
    assert versions(job) == [(1, 3, "A"), (3, None, "C")]


def test_run_without_new_files_is_noop(job, land):
    job.run()
    assert not job.summary.exists()
    land(
        "first",
        make_event(1, "A"),
        (None, None, None, None, None),
        (None, None, 2, None, None),
    )
    job.run()
    tables = (job.bronze, job.silver, job.history)
    versions_before = [table.version() for table in tables]
    job.run()
    assert [table.version() for table in tables] == versions_before
    assert job.silver.read().count() == 2
    assert collect_sorted_tuples(job.summary.read()) == [(day(1).date(), 1)]


def test_schema_inferred_from_first_files_is_reused(job, land, tmp_path):
    land("first", make_event(1, "A"))
    job.ingest()
    write_parquet_file(
        tmp_path / "landing/wider",
        f"{EVENTS_SCHEMA}, extra int",
        [(*make_event(2, "A"), 5)],
    )
    job.ingest()
    assert job.bronze.read().count() == 2
    assert "extra" not in job.bronze.read().columns
    assert collect_sorted_tuples(job.bronze.read(), "rescued_data") == [
        (None,),
        ('{"extra":5}',),
    ]


def test_new_nested_fields_are_rejected_or_rescued_per_drift_policy(
    spark, job, tmp_path
):
    def write_nested_events(file_name, fields, *structs):
        ddl = f"{EVENTS_SCHEMA}, box struct<{fields}>"
        write_parquet_file(
            tmp_path / "landing" / file_name,
            ddl,
            [(*make_event(1, "A"), struct) for struct in structs],
        )

    strict_job = EventJob(
        spark,
        job.landing,
        f"{tmp_path}/target",
        EventSpec(on_drift=SchemaDriftPolicy.FAIL),
    )
    write_nested_events("empty", "a int")
    strict_job.ingest()
    write_nested_events("first", "a int, list array<struct<b int>>", {"a": 1})
    strict_job.ingest()
    drifted_struct = {"a": 2, "list": [{"b": 3, "c": 4}], "d": ""}
    write_nested_events(
        "wider",
        "a int, list array<struct<b int, c int>>, d string",
        drifted_struct,
        None,
    )
    with pytest.raises(SchemaDriftError, match="box.d, box.list.c"):
        strict_job.ingest()
    job.ingest()
    assert collect_sorted_tuples(
        job.bronze.read(), "box IS NULL", "box.a", "box.list.b", "rescued_data"
    ) == [
        (False, 1, None, None),
        (False, 2, [3], '{"box":{"list":[{"c":4}],"d":""}}'),
        (True, None, None, None),
    ]


def test_historical_events_are_replayed_only_around_late_events(
    job, land, as_if_large, monkeypatch
):
    replayed_days = []
    original_replay_log = history.replay_log

    def replay_log_spy(affected_df, new_events_df, prior_events_df, *args):
        log_df = original_replay_log(
            affected_df,
            new_events_df,
            prior_events_df.withColumn("name", lit("old")),
            *args,
        )
        replayed_days.append(
            [
                n
                for (n,) in collect_sorted_tuples(
                    log_df.where("name = 'old'"), "day(event_timestamp)"
                )
            ]
        )
        return original_replay_log(affected_df, new_events_df, prior_events_df, *args)

    monkeypatch.setattr(history, "replay_log", replay_log_spy)
    epoch_event = ("k", day(-19_722), 1, "Z", "Z")
    initial_events = [
        make_event(n, value) for n, value in zip(range(1, 9), "AAAAAACC", strict=True)
    ]
    for batch_id, events in enumerate(
        [initial_events, [make_event(20, "D"), epoch_event], [make_event(4.5, "B")]]
    ):
        land(str(batch_id), *events)
        job.run()
    assert replayed_days == [[], [5, 6, 7]]
    sorted_versions = collect_sorted_tuples(job.history.read(), "start_date", "hash")
    assert "".join(value for _, value in sorted_versions) == "ZABACD"


def test_task_failure_skips_downstream_tasks(job, land, monkeypatch):
    land("first", make_event(1, "A"))
    monkeypatch.setattr(job.silver, "append", crash)
    with pytest.raises(SimulatedCrash):
        job.run()
    assert job.bronze.exists()
    assert not job.history.exists()


def test_live_streams_ingest_new_files_and_scheduled_runs_resume_from_them(
    spark, job, land
):
    land("first", make_event(1, "A"))
    with job.live(every=timedelta(milliseconds=200)) as process_available:
        process_available()
        land("second", make_event(1, "A"), make_event(2, "B"))
        process_available()
        assert job.silver.read().count() == 2
    assert spark.streams.active == []
    job.run()
    assert (job.bronze.read().count(), job.silver.read().count()) == (3, 2)


def test_replayed_batch_is_not_double_counted(spark, table, land, tmp_path):
    feed = parquet_rows(
        spark, f"{tmp_path}/landing", frame(spark, EVENTS_SCHEMA, []).schema
    )
    upsert_latest = handlers.upsert_latest_handler(table, ["id"], ["event_timestamp"])

    def crash_after_writing(batch_df, batch):
        upsert_latest(batch_df, batch)
        crash()

    land("first", make_event(5, "newest"))
    with pytest.raises(SimulatedCrash):
        feed.drain(crash_after_writing, f"{tmp_path}/checkpoint")
    land("second", make_event(2, "late"))
    feed.drain(upsert_latest, f"{tmp_path}/checkpoint")
    assert collect_sorted_tuples(table.read(), "name", "arrivals") == [("newest", 2)]


def test_watermark_deduplication_keeps_state_for_recent_events_only(
    spark, table, land, tmp_path
):
    stream_df = parquet_rows(
        spark, f"{tmp_path}/landing", frame(spark, EVENTS_SCHEMA, []).schema
    ).stream
    deduplicated_df = deduplicate_within_watermark(
        stream_df, ["primary_key"], "event_timestamp", timedelta(days=3)
    )
    for file_name, days in (("first", [1, 1, 9, 10]), ("second", [1, 8, 9, 11])):
        land(file_name, *(make_event(day_number, "A") for day_number in days))
        Feed(deduplicated_df).drain(table.append, f"{tmp_path}/checkpoint")
    assert collect_sorted_tuples(table.read(), "day(event_timestamp)") == [
        (1,),
        (8,),
        (9,),
        (10,),
        (11,),
    ]
    state_df = spark.read.format("statestore").load(f"{tmp_path}/checkpoint")
    assert collect_sorted_tuples(state_df, "day(key.event_timestamp)") == [
        (9,),
        (10,),
        (11,),
    ]
