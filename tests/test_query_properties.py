"""Test invariants of results with no exact SQL reference: estimates, keys, file sizes, forecasts."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter
from math import ceil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from laketier.operators.file_listing import MIB
from laketier.operators.monitoring import daily_volumes, forecast_volumes
from laketier.queries import (
    customer_load,
    dimensions,
    estimates,
    load_audits,
    maintenance,
    merges,
    streams,
    text_feeds,
)
from laketier.queries.dimensions import CUSTOMER_ATTRIBUTES
from laketier.queries.recordings import read_table
from tests.support import day, sort_rows, records, run_sql, collect_sorted_tuples


@pytest.fixture(params=["recorded_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_exact_rows(sql, data_dir):
    return sort_rows(tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())


def assert_close_counts(result, sql, data_dir, estimated):
    """Assert the last ``estimated`` columns match within 5% or 2, and the rest match exactly."""
    for actual, expected in zip(
        collect_sorted_tuples(result), compute_exact_rows(sql, data_dir), strict=True
    ):
        assert actual[:-estimated] == expected[:-estimated]
        assert actual[-estimated:] == pytest.approx(
            expected[-estimated:], rel=0.05, abs=2
        )


def test_column_profiles_are_within_tolerance(spark, data_dir):
    profile = estimates.approx_column_profile(spark, data_dir)
    assert_close_counts(
        profile, estimates.EXACT_COLUMN_PROFILE_SQL, data_dir, estimated=1
    )


def test_daily_and_weekly_distinct_counts_are_within_tolerance(spark, data_dir):
    counts = estimates.approx_daily_distinct_ids(spark, data_dir)
    assert_close_counts(counts, estimates.EXACT_DAILY_IDS_SQL, data_dir, estimated=2)


def test_lateness_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    lateness_by_channel = dict(
        compute_exact_rows(estimates.SORTED_LATENESS_SQL, data_dir)
    )
    quantiles = estimates.approx_lateness_quantiles(spark, data_dir)
    for channel, count, *quantile_values, max_lateness in collect_sorted_tuples(
        quantiles
    ):
        values = lateness_by_channel.pop(channel)
        assert (count, max_lateness) == (len(values), values[-1])
        for probability, value in zip((0.5, 0.95, 0.99), quantile_values, strict=True):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.002 * count + 1 for rank in ranks
            )
    assert not lateness_by_channel


def test_bounded_deduplication_keeps_each_on_time_event_once(spark, data_dir):
    deduplicated = collect_sorted_tuples(streams.stream_dedup_bounded(spark, data_dir))
    event_keys = {row[:2] for row in deduplicated}
    assert len(event_keys) == len(deduplicated)
    assert event_keys >= set(compute_exact_rows(streams.ON_TIME_EVENTS_SQL, data_dir))
    source_sql = "SELECT primary_key, event_timestamp, row_id, id FROM event_files"
    assert set(deduplicated) <= set(compute_exact_rows(source_sql, data_dir))


@pytest.mark.parametrize(
    "query", [customer_load.customer_history_stream, dimensions.scd2_every_arrival]
)
def test_every_version_has_batch_id_and_unique_surrogate_key(spark, awkward_dir, query):
    count_exprs = ("count(*)", "count(batch_id)", "count(DISTINCT surrogate_key)")
    ((row_count, batch_id_count, key_count),) = collect_sorted_tuples(
        query(spark, awkward_dir), *count_exprs
    )
    assert row_count == batch_id_count == key_count


def test_row_hashes_match_if_and_only_if_values_match(spark, awkward_dir):
    source = read_table(spark, awkward_dir, "customer_files")
    hashed = dimensions.row_hash(spark, awkward_dir).join(source, "row_id")
    pairs = {
        (row[0], row[1:])
        for row in collect_sorted_tuples(hashed, "row_hash", *CUSTOMER_ATTRIBUTES)
    }
    hashes, values = map(set, zip(*pairs, strict=True))
    assert len(hashes) == len(values) == len(pairs)
    assert set(map(len, hashes)) == {64}


def test_rescued_data_preserves_source_values(spark, data_dir):
    lines = dict(
        compute_exact_rows("SELECT line_id, raw_line FROM customer_json", data_dir)
    )
    for row in records(text_feeds.drift_rescue_json(spark, data_dir)):
        line = lines[row["line_id"]]
        rescued = row["rescued_data"]
        if row["is_malformed"]:
            assert rescued == line
        elif rescued is None:
            assert row["rescued_fields"] is None
        else:
            assert json.loads(line) | json.loads(rescued) == json.loads(line)


def test_compaction_plan_limits_group_count_and_size(spark, data_dir, either_size):
    plan = maintenance.compaction_plan(spark, data_dir)
    groups = plan.groupBy("table_path", "group_no").agg(
        F.sum("size_bytes").alias("bytes")
    )
    table_stats = groups.groupBy("table_path").agg(
        F.count("group_no"), F.sum("bytes"), F.max("bytes")
    )
    for _, group_count, total_bytes, max_group_bytes in collect_sorted_tuples(
        table_stats
    ):
        assert max_group_bytes <= 128 * MIB
        assert 1 <= group_count <= total_bytes // (64 * MIB) + 1


def test_small_table_is_compacted_into_one_file(spark, recorded_dir):
    files = maintenance.compact_table(spark, recorded_dir).select(
        "data_file", "file_bytes"
    )
    ((path, size),) = collect_sorted_tuples(files.distinct())
    assert path.endswith(".parquet") and size > 0


def test_auto_compaction_reports_actual_file_counts(spark, awkward_dir):
    report = maintenance.auto_compact(spark, awkward_dir)
    assert collect_sorted_tuples(
        report, "delivery", "small_before", "was_compacted", "small_after"
    ) == [
        (1, 8, False, 8),
        (2, 16, True, 1),
        (3, 9, False, 9),
    ]


def test_small_tables_are_written_as_single_files(spark, awkward_dir):
    sizes = maintenance.sized_write(spark, awkward_dir)
    assert set(
        collect_sorted_tuples(sizes, "file_count", "total_bytes = largest_bytes")
    ) == {(1, True)}


def test_forecast_outperforms_mean_baseline_on_holdout_days(spark, recorded_dir):
    error_exprs = (
        f"sum(abs({model}_records - actual_records))"
        for model in ("predicted", "baseline")
    )
    ((model_error, baseline_error),) = collect_sorted_tuples(
        load_audits.load_volume_forecast(spark, recorded_dir), *error_exprs
    )
    assert model_error <= 0.7 * baseline_error


def test_future_volumes_do_not_leak_into_forecast(spark, data_dir):
    volumes = daily_volumes(read_table(spark, data_dir, "run_logs"))
    cutoff = day(21).date()
    masked_actuals = when(col("run_date") < cutoff, col("actual_records")).otherwise(1)
    original_forecast, masked_forecast = (
        collect_sorted_tuples(forecast_volumes(df, cutoff).drop("actual_records"))
        for df in (volumes, volumes.withColumn("actual_records", masked_actuals))
    )
    assert original_forecast == masked_forecast
    assert all(0 <= predicted < float("inf") for *_, predicted in original_forecast)


def test_small_batch_merge_leaves_most_silver_files_unchanged(spark, recorded_dir):
    rows = records(merges.merge_small_batch(spark, recorded_dir))
    rows_per_file = Counter(row["old_file"] for row in rows if row["old_file"])
    changed_keys = set(
        compute_exact_rows(
            "SELECT source_table, id FROM day_changes WHERE id NOT NULL", recorded_dir
        )
    )
    matched_files = {
        row["old_file"]
        for row in rows
        if (row["source_table"], row["id"]) in changed_keys
    }
    rewritten_files = {
        row["old_file"] for row in rows if row["old_file"] != row["data_file"]
    } - {None}

    assert max(rows_per_file.values()) <= ceil(rows_per_file.total() / 32)
    assert (
        rewritten_files == matched_files - {None}
        and len(rewritten_files) < len(rows_per_file) / 2
    )
    assert (rows[0]["files_before"], rows[0]["files_rewritten"]) == (
        len(rows_per_file),
        len(rewritten_files),
    )
