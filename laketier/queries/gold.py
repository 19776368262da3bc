"""Gold-layer aggregates over the stored tables and the recorded event feed."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lag, lit

from laketier.operators.history import get_current_versions
from laketier.operators.skew import lookup_join
from laketier.plans.daily_rollups import DailyEventCounts
from laketier.plans.dimension_load import CUSTOMERS
from laketier.queries.database_load import (
    RECORD_LOAD,
    REGION_MEASURES,
    REGION_MEASURES_SQL,
)
from laketier.queries.event_job import EVENT_DATE_SQL
from laketier.queries.recordings import (
    DELIVERY_SQL,
    split_by_cutoffs,
    read_table,
    create_table_from,
)
from laketier.sources.scratch import scratch_folder
from laketier.sources.table import Batch

CURRENT_CUSTOMERS_SQL = """
WITH current_customers AS (
    FROM customer_history WHERE is_current QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY effective_date DESC, surrogate_key DESC) = 1)"""


def gold_avg_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the average amount and total quantity per table and region from silver."""
    silver = read_table(spark, data_dir, "silver_records")
    return create_table_from(RECORD_LOAD.summarize(silver), "gold").read()


STORED_SILVER_MEASURES_SQL = (
    f"SELECT {REGION_MEASURES_SQL} FROM silver_records GROUP BY ALL"
)


def gold_multi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate silver measures by source table, region and current customer status."""
    customers = get_current_versions(
        read_table(spark, data_dir, "customer_history"), CUSTOMERS
    )
    enriched = lookup_join(
        read_table(spark, data_dir, "silver_records"),
        customers.selectExpr("customer_id", "status", "true AS has_customer"),
        CUSTOMERS.keys,
    )
    agg_spec = replace(
        REGION_MEASURES, groups=(*REGION_MEASURES.groups, "has_customer", "status")
    )
    return create_table_from(
        agg_spec.of(enriched.fillna({"has_customer": False})), "gold"
    ).read()


MEASURES_BY_OWNER_STATUS_SQL = f"""{CURRENT_CUSTOMERS_SQL}
SELECT source_table, some_dimension_column, surrogate_key IS NOT NULL AS has_customer, status,
       count(*) AS row_count, avg(some_measure_column) AS avg_measure,
       sum(other_measure)::BIGINT AS total_measure
FROM silver_records LEFT JOIN current_customers USING (customer_id) GROUP BY ALL"""


def daily_counts_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous and updated daily counts for dates changed by each of three deliveries."""
    rollup = DailyEventCounts(spark, scratch_folder(spark, "counts"))
    deliveries = split_by_cutoffs(
        read_table(spark, data_dir, "event_files"), "landed_at"
    )
    snapshots = []
    for batch_id, events in enumerate(deliveries, start=1):
        rollup.add(events, Batch("delivery", batch_id))
        snapshots.append(
            rollup.summary.read().select(lit(batch_id).alias("delivery"), "*")
        )
    date_window = Window.partitionBy("event_date").orderBy("delivery")
    previous_total = lag("total_events", 1, 0).over(date_window)
    return (
        reduce(DataFrame.unionByName, snapshots)
        .select(
            "delivery",
            "event_date",
            previous_total.alias("previous_total"),
            "total_events",
        )
        .where("total_events > previous_total")
    )


RESTATED_COUNTS_SQL = f"""
WITH events AS (
    SELECT {EVENT_DATE_SQL}, min({DELIVERY_SQL}) AS delivery
    FROM event_files GROUP BY primary_key, event_timestamp),
totals AS (
    SELECT delivery, event_date, count(*) AS added,
           sum(count(*)) OVER (PARTITION BY event_date ORDER BY delivery)::BIGINT AS total_events
    FROM events GROUP BY delivery, event_date)
SELECT delivery, event_date, total_events - added AS previous_total, total_events FROM totals"""
