"""Queries over keyed tables with change data feeds and their downstream consumers."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from laketier.functions.clock import utc_midnight
from laketier.operators.change_feed import (
    change_feed_from_snapshots,
    get_latest_changes,
)
from laketier.operators.temporal import snapshots
from laketier.plans.dimension_load import CUSTOMERS
from laketier.plans.tracked_table import TrackedTable
from laketier.queries.database_load import REGION_MEASURES
from laketier.queries.dimensions import CUSTOMER_ATTRIBUTES
from laketier.queries.point_in_time import QUARTERLY_SNAPSHOTS_SQL
from laketier.queries.recordings import (
    DELIVERY_SQL,
    FIRST_CUTOFF_SQL,
    SECOND_CUTOFF_SQL,
    new_table,
    split_by_cutoffs,
    read_table,
)
from laketier.sources.scratch import scratch_folder
from laketier.streaming.follower import AppendConsumer
from laketier.streaming.handlers import replication_handler

_RECORD_KEYS = ("source_table", "id")
_RECORD_VALUES = ("some_dimension_column", "some_measure_column", "other_measure")
_HALF_YEAR = (utc_midnight(2023, 7, 1), utc_midnight(2024, 1, 1))

# Defines the `states` CTE: a full snapshot of the keyed table at each of its three versions.
_RECORD_STATES_SQL = f"""
WITH captured AS (
    SELECT *, false AS is_delete FROM source_changes
    UNION ALL BY NAME SELECT *, true AS is_delete FROM source_deletes),
visible AS (
    FROM (SELECT *, unnest([1, 2, 3]) AS commit_version FROM captured WHERE id IS NOT NULL)
    WHERE commit_version = 3
       OR committed_at < [{FIRST_CUTOFF_SQL}, {SECOND_CUTOFF_SQL}][commit_version]),
states AS (
    FROM visible QUALIFY NOT is_delete AND row_number() OVER (
        PARTITION BY commit_version, source_table, id
        ORDER BY committed_at DESC, is_delete DESC, change_id DESC) = 1)"""

# Expands the `changed` CTE (keys with their before and after values) into change feed rows.
_IMAGES_SQL = """
SELECT * EXCLUDE (before, after), IF(after IS NULL, 'delete', 'update_preimage') AS change_type,
       before.*
FROM changed WHERE before IS NOT NULL
UNION ALL
SELECT * EXCLUDE (before, after), IF(before IS NULL, 'insert', 'update_postimage'), after.*
FROM changed WHERE after IS NOT NULL"""


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, deletes and update images across three versions of the source records."""
    records = _new_tracked_table(spark)
    for changes_df in _record_changes(spark, data_dir):
        records.commit(changes_df)
    return records.changes()


RECORD_CHANGES_SQL = f"""{_RECORD_STATES_SQL},
packed AS (
    SELECT commit_version, source_table, id, struct_pack({", ".join(_RECORD_VALUES)}) AS image
    FROM states),
changed AS (
    SELECT commit_version, source_table, id, o.image AS before, n.image AS after
    FROM (SELECT * REPLACE (commit_version + 1 AS commit_version) FROM packed) o
    FULL JOIN packed n USING (commit_version, source_table, id)
    WHERE o.image IS DISTINCT FROM n.image AND commit_version <= 3)
{_IMAGES_SQL}"""


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net changes to the customer table over six months by diffing two snapshots."""
    history_df = read_table(spark, data_dir, "customer_history")
    old_df, new_df = (snapshots(history_df, CUSTOMERS, [as_of]) for as_of in _HALF_YEAR)
    return change_feed_from_snapshots(
        old_df, new_df, CUSTOMERS.keys, CUSTOMER_ATTRIBUTES
    )


NET_CUSTOMER_CHANGES_SQL = f"""
WITH packed AS (
    SELECT as_of, customer_id, struct_pack({", ".join(CUSTOMER_ATTRIBUTES)}) AS image
    FROM ({QUARTERLY_SNAPSHOTS_SQL})),
changed AS (
    SELECT customer_id, o.image AS before, n.image AS after
    FROM (FROM packed WHERE as_of = '{_HALF_YEAR[0]}') o
    FULL JOIN (FROM packed WHERE as_of = '{_HALF_YEAR[1]}') n USING (customer_id)
    WHERE o.image IS DISTINCT FROM n.image)
{_IMAGES_SQL}"""


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after each of three commits, refreshed incrementally from the change feed."""
    records = _new_tracked_table(spark)
    gold = new_table(spark, "gold")
    gold_snapshots = []
    for changes_df in _record_changes(spark, data_dir):
        version_col = lit(records.commit(changes_df)).alias("commit_version")
        records.refresh_summary(gold, REGION_MEASURES)
        gold_snapshots.append(gold.read().select(version_col, "*").drop("tallies"))
    return reduce(DataFrame.unionByName, gold_snapshots)


GOLD_PER_VERSION_SQL = f"""{_RECORD_STATES_SQL}
SELECT commit_version, source_table, some_dimension_column, count(*) AS row_count,
       avg(some_measure_column) FILTER (isfinite(some_measure_column)) AS avg_measure,
       sum(other_measure)::BIGINT AS total_measure
FROM states GROUP BY ALL"""


def stream_change_feed_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active customers, replicated by streaming the customer table's change feed."""
    root = scratch_folder(spark, "customers")
    keys = ["customer_id"]
    customers = TrackedTable(spark, root, keys, CUSTOMER_ATTRIBUTES)
    replica = new_table(spark, "active")
    handler = replication_handler(replica, keys, keep=col("status") == "active")
    for batch_df in split_by_cutoffs(
        read_table(spark, data_dir, "customer_files"), "landed_at"
    ):
        customers.commit(
            get_latest_changes(batch_df, None, keys, ["landed_at", "row_id"])
        )
        AppendConsumer(customers.feed, f"{root}/checkpoint").drain(handler)
    return replica.read().select(
        "customer_id", "name", "email", "address", "commit_version"
    )


ACTIVE_CUSTOMERS_SQL = f"""
WITH dated AS (
    SELECT *, {DELIVERY_SQL} AS commit_version, [name, email, address, status] AS state
    FROM customer_files WHERE customer_id IS NOT NULL),
offered AS (
    FROM dated QUALIFY row_number() OVER (
        PARTITION BY customer_id, commit_version ORDER BY landed_at DESC, row_id DESC) = 1),
published AS (
    FROM offered QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY customer_id ORDER BY commit_version))
SELECT customer_id, name, email, address, commit_version FROM published
QUALIFY commit_version = max(commit_version) OVER (PARTITION BY customer_id)
    AND status = 'active'"""


def _new_tracked_table(spark: SparkSession) -> TrackedTable:
    return TrackedTable(
        spark, scratch_folder(spark, "records"), _RECORD_KEYS, _RECORD_VALUES
    )


def _record_changes(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    order_by = ("committed_at", "change_id")
    columns = (*_RECORD_KEYS, *_RECORD_VALUES, *order_by)
    upserts_df = read_table(spark, data_dir, "source_changes").select(*columns)
    deletes_df = read_table(spark, data_dir, "source_deletes")
    for upsert_batch, delete_batch in zip(
        split_by_cutoffs(upserts_df, order_by[0]),
        split_by_cutoffs(deletes_df, order_by[0]),
        strict=True,
    ):
        yield get_latest_changes(upsert_batch, delete_batch, _RECORD_KEYS, order_by)
