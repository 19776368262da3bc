"""Audits and repairs of the stored customer dimension."""

from pyspark.sql import DataFrame, SparkSession

from laketier.operators import history_checks
from laketier.plans.dimension_load import CUSTOMERS
from laketier.queries.dimensions import CUSTOMER_ATTRIBUTES
from laketier.queries.recordings import read_table, create_table_from

_VALIDITY_COLUMNS = ("effective_date", "expiry_date", "is_current")
_VERSION_WINDOW_SQL = """
    WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date, surrogate_key)"""


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with zero or multiple current rows, gaps, overlaps or inconsistent flags."""
    versions = read_table(spark, data_dir, "customer_history")
    return history_checks.find_integrity_violations(versions, CUSTOMERS)


INTERVAL_VIOLATIONS_SQL = f"""
WITH versions AS (
    SELECT *, lead(effective_date) OVER w AS next_start
    FROM customer_history WHERE customer_id IS NOT NULL {_VERSION_WINDOW_SQL})
SELECT customer_id, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (expiry_date < next_start) AS gap_count,
       count(*) FILTER (coalesce(expiry_date, 'infinity') > next_start) AS overlap_count,
       count(*) FILTER (expiry_date < effective_date) AS reversed_count,
       count(*) FILTER (is_current = (expiry_date IS NOT NULL)) AS flag_mismatches
FROM versions GROUP BY customer_id
HAVING current_rows != 1 OR gap_count + overlap_count + reversed_count + flag_mismatches > 0"""


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate versions, gaps and overlaps, leaving one current row per customer."""
    versions = read_table(spark, data_dir, "customer_history")
    table = create_table_from(
        history_checks.repair_intervals(versions, CUSTOMERS), "customers"
    )
    return table.read().select(
        "surrogate_key", "customer_id", *_VALIDITY_COLUMNS, "was_changed"
    )


REPAIRED_INTERVALS_SQL = f"""
WITH kept AS (
    FROM customer_history WHERE customer_id IS NOT NULL
    QUALIFY surrogate_key = max(surrogate_key) OVER (PARTITION BY customer_id, effective_date)),
chained AS (SELECT *, lead(effective_date) OVER w AS ends FROM kept {_VERSION_WINDOW_SQL})
SELECT surrogate_key, customer_id, effective_date, ends AS expiry_date, ends IS NULL AS is_current,
       c.expiry_date IS DISTINCT FROM ends OR c.is_current != (ends IS NULL) AS was_changed
FROM chained c
UNION ALL
SELECT surrogate_key, customer_id, effective_date, expiry_date, is_current, false
FROM customer_history WHERE customer_id IS NULL"""


def history_collapse_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive versions with identical attributes into a single version."""
    versions = read_table(spark, data_dir, "customer_history")
    collapsed = history_checks.collapse_unchanged(
        versions, CUSTOMERS, CUSTOMER_ATTRIBUTES
    )
    columns = (
        "surrogate_key",
        "customer_id",
        "status",
        *_VALIDITY_COLUMNS,
        "versions_folded",
    )
    return create_table_from(collapsed, "customers").read().select(*columns)


COLLAPSED_VERSIONS_SQL = f"""
WITH states AS (SELECT *, [name, email, address, status] AS state FROM customer_history),
marked AS (
    SELECT *, customer_id IS NULL OR state IS DISTINCT FROM lag(state) OVER w
              OR coalesce(lag(expiry_date) OVER w < effective_date, false) AS opens,
           row_number() OVER w AS place
    FROM states {_VERSION_WINDOW_SQL}),
numbered AS (SELECT *, sum(opens::INT) OVER w AS stretch FROM marked {_VERSION_WINDOW_SQL})
SELECT first(surrogate_key ORDER BY place) AS surrogate_key, customer_id,
       first(status ORDER BY place) AS status, min(effective_date) AS effective_date,
       last(expiry_date ORDER BY place) AS expiry_date,
       last(is_current ORDER BY place) AS is_current, count(*) AS versions_folded
FROM numbered GROUP BY customer_id, stretch"""


def history_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level audit trail with each change's timestamp, old value and new value."""
    versions = read_table(spark, data_dir, "customer_history")
    changes = history_checks.get_attribute_changes(
        versions, CUSTOMERS, CUSTOMER_ATTRIBUTES
    )
    return changes.select(
        "surrogate_key",
        "attribute",
        "customer_id",
        "changed_at",
        "old_value",
        "new_value",
    )


ATTRIBUTE_CHANGES_SQL = """
WITH cells AS (
    FROM customer_history
    UNPIVOT INCLUDE NULLS (new_value FOR attribute IN (name, email, address, status)))
SELECT surrogate_key, attribute, customer_id, effective_date AS changed_at,
       lag(new_value) OVER w AS old_value, new_value
FROM cells WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id, attribute ORDER BY effective_date, surrogate_key)
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value"""
