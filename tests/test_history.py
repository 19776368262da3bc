"""Tests for SCD Type 2 merges, point-in-time lookups and history repair."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from laketier.functions.clock import instant
from laketier.operators import history, history_checks, temporal
from laketier.operators.history import DimensionSpec
from laketier.plans.dimension_load import CUSTOMER_SCHEMA, DimensionLoad
from laketier.plans.history_table import HistoryTable
from laketier.sources.table import Batch
from laketier.streaming.ingest import IngestSource
from tests.support import (
    day,
    frame,
    write_parquet_file,
    sort_rows,
    collect_sorted_tuples,
)

DIMENSION = DimensionSpec(keys=("id",))
# Key 1 changes and reverts, 2 is resent unchanged, 3 starts as null, and 4 first appears in batch 2.
BATCHES = {
    1: [(1, "A"), (2, "A"), (3, None)],
    2: [(1, "B"), (2, "A"), (3, "A"), (4, "A")],
    3: [(1, "A")],
}


def make_new_versions(source, number):
    return history.create_versions(
        source, DIMENSION, instant(day(number)), number, ["id"]
    )


def every_arrival(table, source, number):
    table.version_every_arrival(make_new_versions(source, number))


def on_change(table, source, number):
    table.version_on_change(source, ["value"], day(number))


def expire_on_match(table, source, number):
    table.expire_on_match(make_new_versions(source, number))


def expire_on_hash(table, source, number):
    table.expire_on_hash(source, "value", day(number))


@pytest.fixture
def table(spark, tmp_path):
    return HistoryTable(spark, f"{tmp_path}/history", DIMENSION)


def merge_batches(table, merge_fn, batch_ids):
    for batch_id in batch_ids:
        merge_fn(
            table,
            frame(table.spark, "id int, value string", BATCHES[batch_id]),
            batch_id,
        )


def format_versions(history_df) -> list[str]:
    """Format each key's versions as a string: ``A1-2`` is value A from batch 1 until batch 2."""
    versions_by_key = {}
    columns = ("id", "day(effective_date)", "day(expiry_date)", "value", "is_current")
    for key, start, end, value, is_current in collect_sorted_tuples(
        history_df, *columns
    ):
        assert is_current == (end is None)
        versions_by_key.setdefault(key, []).append(f"{value or '?'}{start}-{end or ''}")
    return [" ".join(versions) for versions in versions_by_key.values()]


@pytest.mark.parametrize(
    ("apply", "expected"),
    [
        (every_arrival, ["A1-2 B2-3 A3-", "A1-2 A2-", "?1-2 A2-", "A2-"]),
        (on_change, ["A1-2 B2-3 A3-", "A1-", "?1-2 A2-", "A2-"]),
        (expire_on_match, ["A1-2 A3-", "A1-2", "?1-2", "A2-"]),
        (expire_on_hash, ["A1-2", "A1-", "?1-", "A2-"]),
    ],
)
def test_merge_strategy_builds_expected_history(table, apply, expected):
    merge_batches(table, apply, BATCHES)
    assert format_versions(table.read()) == expected


def test_merge_on_change_is_idempotent(table):
    merge_batches(table, on_change, [1, 2, 2])
    assert collect_sorted_tuples(table.read(version=3)) == collect_sorted_tuples(
        table.read(version=2)
    )


def test_expired_versions_are_not_rewritten(table, as_if_large):
    merge_batches(table, every_arrival, [1, 2])
    expired_rows = collect_sorted_tuples(
        table.read_with_files().where("NOT is_current")
    )
    merge_batches(table, every_arrival, [3])
    assert set(expired_rows) < set(collect_sorted_tuples(table.read_with_files()))


def test_out_of_order_records_produce_same_dimension_and_surrogate_keys(
    spark, tmp_path, either_size
):
    choice = random.Random(1).choice
    order_by = ("landed_at", "row_id")
    rows = [
        (n, choice([7, 7, 7, None, 1, 2]), day(choice(range(1, 9)))) for n in range(150)
    ]
    source_df = frame(spark, "row_id int, id int, landed_at timestamp", rows)
    full_load, incremental_load = (
        DimensionLoad(spark, f"{tmp_path}/{name}", DIMENSION, order_by) for name in "ab"
    )
    full_load.merge(source_df, Batch("feed", 0))
    for batch_id in (0, 1, 1, 2):
        incremental_load.merge(
            source_df.where(col("row_id") % 3 == batch_id), Batch("feed", batch_id)
        )
    columns = ("row_id", "surrogate_key", "effective_date", "expiry_date", "is_current")
    assert collect_sorted_tuples(
        incremental_load.history.read(), *columns
    ) == collect_sorted_tuples(full_load.history.read(), *columns)


def test_streaming_load_creates_versions_from_new_files(spark, tmp_path):
    load = DimensionLoad(spark, f"{tmp_path}/lake")
    ingest_source = IngestSource.from_folder(
        spark, f"{tmp_path}/landing", "parquet", CUSTOMER_SCHEMA
    )
    query = load.start(ingest_source, every=timedelta(milliseconds=100))
    try:
        for status in ("trial", "active"):
            path = tmp_path / "landing" / status
            write_parquet_file(path, "customer_id int, status string", [(1, status)])
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(
        load.history.read(), "batch_id", "status", "is_current"
    ) == [
        (0, "trial", False),
        (1, "active", True),
    ]


@pytest.fixture
def tangled(spark):
    """Return a history with overlapping, nested and inverted intervals and duplicate start times."""
    choice = random.Random(2).choice
    timestamps = [day(n / 7) for n in range(60)]
    rows = [
        (
            choice([7, 7, 1, 2, None]),
            f"k{n}",
            choice(timestamps),
            choice([None, *timestamps]),
            choice([True, False]),
        )
        for n in range(120)
    ]
    interval_ddl = "effective_date timestamp, expiry_date timestamp"
    return frame(
        spark, f"id int, surrogate_key string, {interval_ddl}, is_current boolean", rows
    )


def test_interval_repair_fixes_integrity_violations_and_is_idempotent(tangled):
    assert history_checks.find_integrity_violations(tangled, DIMENSION).count() == 3
    repaired_df = history_checks.repair_intervals(tangled, DIMENSION).drop(
        "was_changed"
    )
    assert history_checks.find_integrity_violations(repaired_df, DIMENSION).isEmpty()
    assert (
        history_checks.repair_intervals(repaired_df, DIMENSION)
        .where("was_changed")
        .isEmpty()
    )


def test_as_of_lookup_matches_brute_force_search(spark, tangled, either_size):
    fact_rows = [(key, day(n / 14)) for key in (7, 1, 3, None) for n in range(-2, 124)]
    versions = collect_sorted_tuples(
        tangled, "id", "effective_date", "surrogate_key", "expiry_date"
    )

    def find_expected_version(key, as_of):
        matches = [
            surrogate_key
            for business_key, start, surrogate_key, end in versions
            if key is not None
            and business_key == key
            and start <= as_of
            and (not end or as_of < end)
        ]
        return matches[-1] if matches else None

    facts_df = frame(spark, "id int, at timestamp", fact_rows)
    result_df = temporal.lookup_version_as_of(facts_df, tangled, DIMENSION, "at")
    expected = sort_rows(
        (key, as_of, find_expected_version(key, as_of), key in (7, 1))
        for key, as_of in fact_rows
    )
    assert collect_sorted_tuples(result_df) == expected
