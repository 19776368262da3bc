"""Test that hot keys are spread across tasks without changing results, and plans stay efficient."""

import random
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from laketier.functions.shapes import create_empty_df
from laketier.operators.dedup import (
    deduplicate_incremental,
    last_per_key,
    deduplicate_change_log,
)
from laketier.operators.identity import resolve_entities
from laketier.operators.key_filter import prefilter_by_time_bound, split_by_bloom_filter
from laketier.operators.marks import WATERMARKS_PER_FILTER, Watermarks
from laketier.operators.merge import upsert
from laketier.operators.skew import hot_keys, lookup_join, salt_count
from laketier.operators.timeline import Timeline
from laketier.queries.recordings import read_table
from laketier.sizing import PRUNE_RATIO
from tests.support import (
    day,
    frame,
    get_max_partition_rows,
    sort_rows,
    get_query_plan,
    settings,
    collect_sorted_tuples,
)

ROWS = 3_000
HOT_KEY_ROWS = 2_700


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which 90% of the rows have key 7."""
    df = spark.range(ROWS, numPartitions=8)
    return df.selectExpr("IF(id % 10 = 0, id, 7) AS key", "id AS at")


def test_timeline_matches_python_reference(spark, either_size):
    choice = random.Random(3).choice
    timestamps = [None, day(1), day(2), day(2.000000001)]
    rows = [
        (
            choice(["hot", "hot", None, None, f"k{n % 9}"]),
            choice(timestamps),
            n,
            choice([None] * 9 + [n % 13]),
        )
        for n in range(400)
    ]
    expected = []
    for _, group in groupby(sort_rows(rows), itemgetter(0)):
        _, _, row_ids, values = zip(*group, strict=True)
        for index, row_id in enumerate(row_ids):
            prior_values = [value for value in values[:index] if value is not None]
            lag_value, _, lead_value = (None, *values, None)[index : index + 3]
            last_value = prior_values[-1] if prior_values else None
            max_value = max(prior_values, default=None)
            expected.append(
                (
                    row_id,
                    lag_value,
                    lead_value,
                    last_value,
                    max_value,
                    sum(prior_values),
                )
            )

    events = frame(spark, "key string, at timestamp, n int, value int", rows)
    timeline = Timeline.of(events, ["key"], ["at", "n"])
    methods = ("preceding", "following", "last_before", "max_before", "sum_before")
    for index, method in enumerate(methods, start=1):
        actual = getattr(timeline, method)("found", "value").rows()
        assert collect_sorted_tuples(actual, "n", "found") == sorted(
            (row[0], row[index]) for row in expected
        ), method


def test_timeline_spreads_hot_key_across_partitions(skewed, as_if_large):
    df = Timeline.of(skewed, ["key"], ["at"]).following("next", "at").rows()
    assert get_max_partition_rows(df.where("next IS NOT NULL")) < HOT_KEY_ROWS / 2


def test_chained_timeline_steps_filter_hot_keys_before_shuffle(skewed, as_if_large):
    timeline = Timeline.of(skewed, ["key"], ["at"]).preceding("before", "at")
    df = (
        timeline.where(expr("at % 3 = 0 OR before IS NULL"))
        .following("next", "at")
        .rows()
    )
    filters = [line for line in get_query_plan(df).splitlines() if "Filter" in line]
    assert any("xxhash64" in line for line in filters)
    assert not any("_is_hot" in line for line in filters)


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    lookup = spark.range(ROWS).selectExpr("int(id) AS key", "string(id) AS name")
    joined = lookup_join(skewed, lookup, ["key"])
    assert get_max_partition_rows(joined) < HOT_KEY_ROWS / 2
    assert joined.where("name = string(key)").count() == joined.count() == ROWS


def test_keys_exceeding_partition_size_are_salted_by_row_count(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("laketier.operators.skew.SPREAD_KEYS", 1)
    rows_per_key = {1: 3, 2: 20, 3: 100, 4: 2_000}
    df = frame(
        spark,
        "key int",
        [(key,) for key, count in rows_per_key.items() for _ in range(count)],
    )
    num_salts = salt_count(xxhash64("key"), hot_keys(df, ["key"]), most=200)
    assert collect_sorted_tuples(df.select("key", num_salts).distinct()) == [
        (1, 1),
        (2, 4),
        (3, 16),
        (4, 200),
    ]


@pytest.mark.parametrize(
    "prune_ratio", ["0", "1000000"], ids=["small batch", "large batch"]
)
@pytest.mark.parametrize("key", [7, None])
def test_merge_spreads_hot_target_key_across_partitions(
    spark, skewed, as_if_large, key, prune_ratio
):
    source = frame(spark, "key bigint, at bigint", [(7, -1), (-7, -1)])
    with settings(spark, {PRUNE_RATIO: prune_ratio}):
        merged = upsert(skewed.replace({7: key}, subset="key"), source, ["key"])
    assert get_max_partition_rows(merged) < HOT_KEY_ROWS / 2
    assert merged.where("at = -1").count() == (HOT_KEY_ROWS + 1 if key else 2)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates, unmatched = split_by_bloom_filter(
        spark.range(1_000_000), spark.range(0, 1_000_000, 5), ["id"]
    )
    assert unmatched.where("id % 5 = 0").isEmpty()
    assert 200_000 <= candidates.count() == 1_000_000 - unmatched.count() < 201_000


@pytest.mark.parametrize(("words", "most"), [(2**21, 2_300), (4, 10_000)])
def test_time_prefilter_keeps_all_rows_at_or_after_per_key_bound(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr("laketier.operators.key_filter.MAX_WORDS", words)
    log = spark.range(10_000).selectExpr("id DIV 10 AS key", "id % 10 AS at")
    bounds = spark.range(400).selectExpr("id AS key", "id % 10 AS since")
    filtered = prefilter_by_time_bound(log, "at", bounds, "since", ["key"])
    assert filtered.where("key < 400 AND at >= key % 10").count() == 2_200
    assert filtered.count() <= most


def test_last_per_key_applies_group_limit_before_shuffle(skewed):
    _, before_shuffle = get_query_plan(last_per_key(skewed, ["key"], ["at"])).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize("key", [7, None])
def test_change_log_deduplication_handles_hot_and_null_keys(skewed, as_if_large, key):
    log = skewed.replace({7: key}, subset="key").selectExpr("key % 1000 AS key", "at")
    expected_regular = [(at % 1000, at) for at in range(ROWS - 1000, ROWS, 10)]
    expected_hot = (
        [(key, ROWS - 1)] if key else [(None, at) for at in range(ROWS) if at % 10]
    )
    assert collect_sorted_tuples(
        deduplicate_change_log(log, ["key"], ["at"])
    ) == sort_rows(expected_regular + expected_hot)


def test_upsert_uses_broadcast_join_for_batch_below_threshold(spark):
    target = spark.range(10**10).selectExpr("id", "'old' AS value")
    plan = get_query_plan(
        upsert(target, frame(spark, "id bigint, value string", [(1, "new")]), ["id"])
    )
    (outer_join,) = (line for line in plan.splitlines() if "Outer" in line)
    assert "BroadcastHashJoin" in outer_join


def test_upsert_skips_join_for_empty_target(spark, skewed):
    assert "Join" not in get_query_plan(
        upsert(create_empty_df(spark, skewed.schema), skewed, ["at"])
    )


def test_watermark_filters_are_pushed_down_to_parquet_scan(spark, recorded_dir):
    watermarks = Watermarks.of(
        frame(spark, "source_table string, mark timestamp", [("orders", day(5))])
    )
    df = watermarks.select(
        read_table(spark, recorded_dir, "source_changes"), "last_updated"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pushed_filters = get_query_plan(df).partition("PushedFilters")[2]
    assert "EqualTo(source_table,orders)" in pushed_filters
    assert "GreaterThan(last_updated" in pushed_filters


def test_watermark_filters_are_pushed_down_for_many_tables(spark, recorded_dir):
    table_names = [f"table{index}" for index in range(WATERMARKS_PER_FILTER + 1)]
    watermarks = frame(
        spark,
        "source_table string, mark timestamp",
        [(name, day(5)) for name in table_names],
    )
    df = Watermarks.of(watermarks).select(
        read_table(spark, recorded_dir, "source_changes"), "last_updated"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        plan = get_query_plan(df)
    assert all(f"EqualTo(source_table,{name})" in plan for name in table_names)


def test_entity_resolution_handles_long_chains_and_skewed_tokens(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        (member, f"t{index + offset}")
        for index, member in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(member, "shared") for member in range(200, 700)] + [
        (900, None),
        (901, None),
    ]
    entities = resolve_entities(
        frame(spark, "id int, token string", edges), "id", "token"
    )
    sizes = entities.groupBy("entity_id", "entity_size").agg(F.count("*"))
    assert collect_sorted_tuples(sizes) == [
        (0, 100, 100),
        (200, 500, 500),
        (900, 1, 1),
        (901, 1, 1),
    ]


@pytest.mark.parametrize("days", [3, 300])
def test_incremental_deduplication_drops_existing_events_for_any_date_range(
    spark, as_if_large, days
):
    ddl = "key string, at timestamp"
    timestamps = [None, *(day(n + 0.5) for n in range(days))]
    existing = frame(spark, ddl, [("old", at) for at in [*timestamps, day(-9)]])
    incoming = frame(
        spark, ddl, [(key, at) for key in ("old", "new", "new") for at in timestamps]
    )
    new_events = deduplicate_incremental(
        incoming, existing, ["key", "at"], order=["key"], time="at"
    )
    assert collect_sorted_tuples(new_events) == [("new", at) for at in timestamps]
