"""Tests for SCD Type 1 merges, change feeds and incrementally refreshed aggregates."""

from functools import partial

import pytest
from pyspark.sql.functions import col

from laketier.operators.aggregates import MeasureSummary
from laketier.operators.change_feed import (
    change_feed_from_snapshots,
    get_latest_changes,
)
from laketier.operators.dedup import deduplicate_changes
from laketier.operators.file_listing import FileSizeThresholds
from laketier.operators.merge import (
    DuplicateKeyError,
    source_col,
    merge,
    merge_action,
    upsert,
)
from laketier.plans.maintenance import compact
from laketier.plans.merging import merge_into, apply_changes_into, upsert_into
from laketier.plans.tracked_table import TrackedTable
from laketier.sources.table import Table
from tests.support import frame, settings, collect_sorted_tuples

KEY_VALUE_SCHEMA = "id int, value string"


def test_upsert_updates_inserts_and_keeps_rows(spark, either_size):
    target = frame(
        spark,
        KEY_VALUE_SCHEMA,
        [(1, "old"), (1, "twice"), (2, "kept"), (None, "stored")],
    )
    source = frame(
        spark, KEY_VALUE_SCHEMA, [(1, None), (3, "new"), (None, "sent"), (None, "sent")]
    )
    merged = upsert(target, source, ["id"], number=7)
    assert collect_sorted_tuples(merged.select("id", "value", merge_action(7))) == [
        (None, "sent", "inserted"),
        (None, "sent", "inserted"),
        (None, "stored", "kept"),
        (1, None, "updated"),
        (1, None, "updated"),
        (2, "kept", "kept"),
        (3, "new", "inserted"),
    ]


def test_upsert_supports_nested_types_and_special_column_names(spark):
    ddl = "id int, at int, `a.b` map<string,int>, `c``d` array<struct<e int>>"
    target = frame(spark, ddl, [(1, 0, {"x": 0}, None)])
    changes = frame(spark, ddl, [(1, 2, {"y": None}, [{"e": 2}, None]), (1, 1, {}, [])])
    merged = upsert(target, deduplicate_changes(changes, ["id"], ["at"]), ["id"])
    assert collect_sorted_tuples(merged) == [(1, 2, [("y", None)], [{"e": 2}, None])]


def test_schema_evolution_is_opt_in(spark):
    target = frame(
        spark, "id int, own int, box struct<a int>", [(1, 5, {"a": 1}), (2, 6, None)]
    )
    source = frame(
        spark, "id int, box struct<b int>, new int", [(1, {"b": 2}, 7), (3, None, 8)]
    )
    assert upsert(target, source.drop("box"), ["id"]).columns == target.columns
    evolved = upsert(target, source, ["id"], evolve=True)
    assert collect_sorted_tuples(evolved, "id", "own", "box.a", "box.b", "new") == [
        (1, 5, None, 2, 7),
        (2, 6, None, None, None),
        (3, None, None, None, 8),
    ]


def test_duplicate_source_keys_are_rejected_before_write(spark, table):
    upsert_into(
        table,
        frame(spark, KEY_VALUE_SCHEMA, [(1, "a"), (None, "b"), (None, "c")]),
        ["id"],
    )
    with pytest.raises(DuplicateKeyError, match="'id': 2"):
        upsert_into(table, frame(spark, KEY_VALUE_SCHEMA, [(2, "a"), (2, "a")]), ["id"])
    assert table.version().number == 1


def test_small_batch_rewrites_only_files_with_matching_keys(spark, table, as_if_large):
    table.append(
        spark.range(40, numPartitions=4).selectExpr("int(id) AS id", "'old' AS value")
    )
    files_before = set(collect_sorted_tuples(table.files()))
    upsert_into(
        table, frame(spark, KEY_VALUE_SCHEMA, [(15, "new"), (99, "new")]), ["id"]
    )
    assert len(files_before & set(collect_sorted_tuples(table.files()))) == 3
    assert table.read().count() == 41
    assert collect_sorted_tuples(table.read().where("value = 'new'"), "id") == [
        (15,),
        (99,),
    ]


def test_apply_changes_prefers_deletes_on_ties_and_is_idempotent(spark, table):
    table.replace(
        frame(
            spark,
            KEY_VALUE_SCHEMA,
            [(1, "a"), (2, "a"), (2, "twice"), (3, "a"), (None, "a")],
        )
    )
    versions = frame(
        spark,
        f"{KEY_VALUE_SCHEMA}, at int",
        [(1, "b", 5), (2, "back", 6), (None, "b", 1)],
    )
    deletes = frame(spark, "id int, at int", [(1, 5), (2, 5), (9, 5), (None, 5)])
    for _ in range(2):
        apply_changes_into(
            table, get_latest_changes(versions, deletes, ["id"], ["at"]), ["id"]
        )
        assert collect_sorted_tuples(table.read()) == [
            (None, "a"),
            (2, "back"),
            (3, "a"),
        ]


def test_change_feed_distinguishes_null_values_from_missing_rows(spark):
    nan, ddl = float("nan"), "id int, value double"
    old = frame(spark, ddl, [(1, None), (2, None), (3, nan), (4, None)])
    new = frame(spark, ddl, [(2, 1.0), (3, nan), (4, None), (5, None)])
    assert collect_sorted_tuples(
        change_feed_from_snapshots(old, new, ["id"], ["value"])
    ) == [
        (1, "delete", None),
        (2, "update_postimage", 1.0),
        (2, "update_preimage", None),
        (5, "insert", None),
    ]


def test_gold_refresh_preserves_precision_after_deleting_large_amount(
    spark, table, tmp_path
):
    value_columns = ["region", "amount", "quantity"]
    tracked = TrackedTable(spark, f"{tmp_path}/tracked", ["id"], value_columns)
    summary = MeasureSummary(["region"], "amount", "quantity")
    ddl = "id int, region string, amount double, quantity int, is_delete boolean"
    for changes in (
        [
            (1, "north", 0.1, 1, False),
            (2, "north", 1e200, 2, False),
            (3, "south", 5.0, 3, False),
        ],
        [(2, None, None, None, True), (3, None, None, None, False)],
    ):
        tracked.commit(frame(spark, ddl, changes))
        tracked.refresh_summary(table, summary)
    assert collect_sorted_tuples(table.read().drop("tallies")) == [
        (None, 1, None, None),
        ("north", 1, pytest.approx(0.1, rel=1e-15), 1),
    ]
    assert collect_sorted_tuples(
        tracked.changes(from_version=2), "id", "change_type"
    ) == [
        (2, "delete"),
        (3, "update_postimage"),
        (3, "update_preimage"),
    ]


def test_merge_clauses_can_reference_source_and_target_columns(spark):
    target = frame(spark, "id int, total int", [(1, 10), (2, 10), (3, -1)])
    source = frame(spark, "id int, step int", [(1, 5), (2, 0), (3, 7)])
    merged = merge(
        target,
        source,
        ["id"],
        among=col("total") >= 0,
        update_if=source_col("step") > 0,
        update={"total": col("total") * source_col("step")},
        insert={"id": source_col("id")},
    )
    assert collect_sorted_tuples(merged) == [(1, 50), (2, 10), (3, None), (3, -1)]


def test_type_widening_applies_to_files_without_matching_keys(
    spark, table, either_size
):
    table.append(
        spark.range(8, numPartitions=4).selectExpr(
            "id", "1.5::decimal(10, 2) AS amount"
        )
    )
    widened_source = spark.sql(
        "SELECT 0L AS id, 123456789012::decimal(14, 2) AS amount"
    )
    upsert_into(table, widened_source, ["id"], evolve=True)
    assert collect_sorted_tuples(table.read(), "string(sum(amount))") == [
        ("123456789022.50",)
    ]


def test_successive_merges_report_their_own_actions(spark, table, either_size):
    table.append(spark.range(4, numPartitions=4))
    for merge_number, ids in enumerate([[0, 7], [2, 9]]):
        upsert_fn = partial(upsert, keys=["id"], number=merge_number)
        merge_into(table, frame(spark, "id long", zip(ids)), ["id"], upsert_fn)
    actions = dict(collect_sorted_tuples(table.read().select("id", merge_action(1))))
    assert actions == {
        0: "kept",
        1: "kept",
        2: "updated",
        3: "kept",
        7: "kept",
        9: "inserted",
    }


def test_files_are_clustered_by_key_after_initial_load_and_compaction(
    spark, table, as_if_large
):
    def upsert_and_count_rewritten_files():
        files_before = set(collect_sorted_tuples(table.files()))
        upsert_into(
            table, spark.range(5_000, 5_100).selectExpr("id", "'new' AS text"), ["id"]
        )
        assert len(files_before) >= 6
        return len(files_before - set(collect_sorted_tuples(table.files())))

    df = (
        spark.range(20_000)
        .selectExpr("id", "sha2(string(id), 256) AS text")
        .repartition(8)
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        upsert_into(table, df, ["id"])
    assert upsert_and_count_rewritten_files() <= 2
    assert compact(
        Table(spark, table.root.path),
        FileSizeThresholds(small=100_000, largest=200_000),
    )
    assert upsert_and_count_rewritten_files() <= 2
