"""Compare each built-in query with its reference SQL.

The SQL omits columns that have no exact expected value. Those are covered by
``test_query_properties``.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from laketier.queries import (
    change_feeds,
    customer_load,
    database_load,
    dimensions,
    estimates,
    event_audits,
    event_job,
    gold,
    history_upkeep,
    load_audits,
    maintenance,
    merges,
    point_in_time,
    quality,
    retention,
    streams,
    text_feeds,
)
from tests.support import LARGE_INPUT_CONF, assert_matches_sql, settings

EXPECTED_SQL = {
    database_load.incremental_load_to_gold: database_load.GOLD_AFTER_THREE_RUNS_SQL,
    database_load.extract_to_raw: database_load.RAW_LAYER_SQL,
    database_load.raw_to_bronze: database_load.BRONZE_LAYER_SQL,
    database_load.bronze_to_silver: database_load.SILVER_LAYER_SQL,
    database_load.incremental_load_next_run: database_load.GOLD_AFTER_NEXT_RUN_SQL,
    database_load.watermark_lookup: database_load.BACKLOG_SQL,
    database_load.watermark_commit: database_load.ADVANCED_WATERMARKS_SQL,
    database_load.run_log_append: database_load.LOGGED_ATTEMPTS_SQL,
    database_load.incremental_load_recovery: database_load.UNINTERRUPTED_COUNTS_SQL,
    database_load.extract_with_lookback: database_load.RAW_WITH_LOOKBACK_SQL,
    database_load.backfill_in_rounds: database_load.BACKFILL_STEPS_SQL,
    load_audits.missed_rows_audit: load_audits.MISSED_ROWS_SQL,
    load_audits.source_reconciliation: load_audits.MISMATCHED_KEYS_SQL,
    load_audits.load_row_accounting: load_audits.ROW_OUTCOMES_SQL,
    load_audits.run_log_health: load_audits.LOAD_HEALTH_SQL,
    load_audits.load_volume_forecast: load_audits.ACTUAL_AND_MEAN_VOLUMES_SQL,
    event_job.event_ingest_to_bronze: event_job.BRONZE_EVENTS_SQL,
    event_job.event_dedup_to_silver: event_job.SILVER_EVENTS_SQL,
    event_job.follower_catch_up: event_job.SILVER_EVENTS_SQL,
    event_job.event_history_to_gold: event_job.EVENT_HISTORY_SQL,
    event_job.daily_summary: event_job.STORED_CURRENT_COUNTS_SQL,
    event_job.daily_event_job: event_job.CURRENT_VERSION_COUNTS_SQL,
    event_job.stream_interval: event_job.LAYER_COUNTS_SQL,
    event_job.bad_delivery_rollback: event_job.WITHDRAWN_EVENTS_SQL,
    event_audits.file_lineage_report: event_audits.DUPLICATE_COUNTS_BY_FILE_SQL,
    event_audits.duplicate_conflicts: event_audits.CONFLICTING_DUPLICATES_SQL,
    event_audits.hash_audit: event_audits.HASH_MISMATCHES_SQL,
    customer_load.customer_history_stream: customer_load.VERSION_PER_ARRIVAL_SQL,
    customer_load.customer_history_resume: customer_load.CONTINUED_HISTORY_SQL,
    customer_load.customer_history_from_json: customer_load.VERSION_PER_JSON_LINE_SQL,
    customer_load.customer_history_all_formats: customer_load.VERSION_PER_RECORD_ALL_FEEDS_SQL,
    text_feeds.stream_json: text_feeds.TYPED_JSON_LINES_SQL,
    text_feeds.stream_csv: text_feeds.TYPED_CSV_LINES_SQL,
    text_feeds.drift_rescue_json: text_feeds.RESCUED_JSON_FIELDS_SQL,
    text_feeds.drift_add_columns: text_feeds.ADDED_CELLS_SQL,
    text_feeds.drift_fail: text_feeds.DELIVERY_OUTCOMES_SQL,
    text_feeds.infer_column_types: text_feeds.INFERRED_TYPES_SQL,
    text_feeds.infer_json_types: text_feeds.INFERRED_JSON_TYPES_SQL,
    text_feeds.schema_drift_report: text_feeds.JSON_FIELD_USAGE_SQL,
    text_feeds.rescued_field_promotion: text_feeds.PROMOTED_FIELDS_SQL,
    merges.merge_upsert: merges.UPSERTED_RECORDS_SQL,
    merges.merge_upsert_evolve: merges.SCHEMA_EVOLVED_RECORDS_SQL,
    merges.merge_with_deletes: merges.MIRRORED_RECORDS_SQL,
    merges.merge_duplicate_key_check: merges.DUPLICATE_KEYS_SQL,
    merges.latest_per_key: merges.LATEST_EVENTS_SQL,
    dimensions.scd2_every_arrival: dimensions.VERSIONED_CUSTOMERS_SQL,
    dimensions.merge_expire_on_match: dimensions.ALTERNATING_VERSIONS_SQL,
    dimensions.scd2_on_change: dimensions.VERSIONED_HASHES_SQL,
    dimensions.merge_expire_on_hash: dimensions.EXPIRED_HASHES_SQL,
    dimensions.scd_mixed_types: dimensions.MIXED_DIMENSION_SQL,
    dimensions.row_hash: dimensions.CHANGE_TYPES_SQL,
    history_upkeep.history_integrity_audit: history_upkeep.INTERVAL_VIOLATIONS_SQL,
    history_upkeep.history_repair: history_upkeep.REPAIRED_INTERVALS_SQL,
    history_upkeep.history_collapse_unchanged: history_upkeep.COLLAPSED_VERSIONS_SQL,
    history_upkeep.history_attribute_changes: history_upkeep.ATTRIBUTE_CHANGES_SQL,
    point_in_time.history_as_of: point_in_time.QUARTERLY_SNAPSHOTS_SQL,
    point_in_time.point_in_time_join: point_in_time.AS_OF_RECORDS_SQL,
    point_in_time.surrogate_key_lookup: point_in_time.AS_OF_VERSION_KEYS_SQL,
    point_in_time.daily_status_counts: point_in_time.CUSTOMERS_PER_DAY_AND_STATUS_SQL,
    change_feeds.change_feed: change_feeds.RECORD_CHANGES_SQL,
    change_feeds.snapshot_change_feed: change_feeds.NET_CUSTOMER_CHANGES_SQL,
    change_feeds.gold_incremental_refresh: change_feeds.GOLD_PER_VERSION_SQL,
    change_feeds.stream_change_feed_replica: change_feeds.ACTIVE_CUSTOMERS_SQL,
    gold.gold_avg_sum: gold.STORED_SILVER_MEASURES_SQL,
    gold.gold_multi_table: gold.MEASURES_BY_OWNER_STATUS_SQL,
    gold.daily_counts_late_refresh: gold.RESTATED_COUNTS_SQL,
    streams.stream_upsert: streams.LATEST_CUSTOMER_RECORDS_SQL,
    streams.stream_hourly_counts: streams.HOURLY_ARRIVALS_SQL,
    streams.stream_enrich_current: streams.ENRICHED_EVENTS_SQL,
    quality.validate_and_quarantine: quality.RULE_RESULTS_SQL,
    quality.enforce_schema: quality.CONFORMED_EVENTS_SQL,
    quality.silver_standardize_customers: quality.STANDARDIZED_CUSTOMERS_SQL,
    quality.learned_validity_bounds: quality.AMOUNT_VERDICTS_SQL,
    quality.customer_identity_clusters: quality.CUSTOMER_ENTITIES_SQL,
    estimates.approx_hot_keys: estimates.HOT_IDS_SQL,
    maintenance.table_maintenance: maintenance.RETAINED_VERSIONS_SQL,
    maintenance.compact_table: maintenance.EVENT_NOTES_SQL,
    maintenance.auto_compact: maintenance.CUMULATIVE_DELIVERED_ROWS_SQL,
    maintenance.sized_write: maintenance.ROWS_PER_TABLE_SQL,
    maintenance.retention_sweep: maintenance.EXPIRED_FILES_SQL,
    maintenance.compaction_plan: maintenance.COMPACTION_CANDIDATES_SQL,
    maintenance.storage_health_report: maintenance.STORAGE_HEALTH_SQL,
    database_load.incremental_load_change_feed: database_load.LAYER_CHANGES_SQL,
    database_load.rebuild_layers_from_raw: database_load.RESTATED_GOLD_SQL,
    database_load.rebuild_change_feed: database_load.RESTATED_SILVER_SQL,
    event_job.event_history_after_rollback: event_job.HISTORY_WITHOUT_BAD_DELIVERIES_SQL,
    merges.merge_small_batch: merges.RECORDS_AFTER_ONE_DAY_SQL,
    text_feeds.drift_add_columns_json: text_feeds.ADDED_JSON_VALUES_SQL,
    retention.scheduled_loads_retention: retention.ROWS_AFTER_EACH_RUN_SQL,
    retention.customer_erasure: retention.ERASURE_RECEIPTS_SQL,
}

# The edge-case dataset also runs with large-input query plans and a time zone far from UTC.
CONF_BY_DATASET = {
    "recorded_dir": {},
    "awkward_dir": {
        **LARGE_INPUT_CONF,
        "spark.sql.session.timeZone": "Pacific/Chatham",
    },
}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def comparisons(request, spark) -> Iterator[dict[object, Future]]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]

    def check_query(query) -> None:
        assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)

    with settings(spark, CONF_BY_DATASET[request.param]), ThreadPoolExecutor(6) as pool:
        selected_queries = [
            case["query"] for case in cases if case["comparisons"] == request.param
        ]
        yield {query: pool.submit(check_query, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
