"""Validation, cleaning and entity resolution for the silver layer."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from laketier.functions.text import normalize_email
from laketier.operators import quality
from laketier.operators.dedup import last_per_key
from laketier.operators.identity import resolve_entities
from laketier.plans.dimension_load import CUSTOMER_SCHEMA
from laketier.plans.screening import QuarantineRouter
from laketier.queries.recordings import new_table, read_table, create_table_from
from laketier.queries.streams import LATEST_CUSTOMER_RECORDS_SQL
from laketier.sources.schemas import parse_schema

_CHANGE_RULES = {
    "has_key": "id IS NOT NULL",
    "has_timestamp": "last_updated IS NOT NULL",
    "measure_ok": "other_measure >= 0",
}

_LOWERED_SQL = (
    "translate({0}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_IS_EMAIL_SQL = "regexp_full_match({0}, '[^ @]+@[^ @]+')"


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source row and read the results back from the valid and quarantine tables."""
    router = _new_quarantine_router(spark)
    router.by_rules(read_table(spark, data_dir, "source_changes"), _CHANGE_RULES)
    valid = router.accepted.read()
    quarantined = router.rejected.read()
    return valid.unionByName(quarantined, allowMissingColumns=True).selectExpr(
        "change_id", "source_table", "failed_rules IS NULL AS is_valid", "failed_rules"
    )


RULE_RESULTS_SQL = """
WITH checked AS (
    SELECT *, concat_ws(',', IF(id IS NULL, 'has_key', NULL),
                        IF(last_updated IS NULL, 'has_timestamp', NULL),
                        IF(other_measure >= 0, NULL, 'measure_ok')) AS failed
    FROM source_changes)
SELECT change_id, source_table, failed = '' AS is_valid, nullif(failed, '') AS failed_rules
FROM checked"""


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that conform to ``event_schema.json`` and quarantine the rest."""
    schema = parse_schema(files(__package__).joinpath("event_schema.json").read_text())
    router = _new_quarantine_router(spark)
    router.by_schema(read_table(spark, data_dir, "event_files"), schema)
    return router.accepted.read()


CONFORMED_EVENTS_SQL = """
SELECT row_id, primary_key, event_timestamp, id::VARCHAR AS id, name, hash,
       timezone('UTC', landed_at)::DATE AS landed_at, NULL::VARCHAR AS region
FROM event_files WHERE primary_key IS NOT NULL AND event_timestamp IS NOT NULL AND id IS NOT NULL"""


def silver_standardize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each customer with standardized text columns."""
    records = read_table(spark, data_dir, "customer_files").dropna(
        subset=["customer_id"]
    )
    latest = last_per_key(
        records, ["customer_id"], ["load_date", "landed_at", "row_id"]
    )
    standardized = quality.standardize_text(
        latest.select(*CUSTOMER_SCHEMA.names),
        plain=["name", "address"],
        codes=["status"],
        emails=["email"],
    )
    return create_table_from(standardized, "customers").read()


STANDARDIZED_CUSTOMERS_SQL = rf"""
WITH tidied AS (
    SELECT customer_id, load_date,
           nullif(trim(regexp_replace(COLUMNS('^(name|email|address|status)$'),
                                      '[ \t\r\n\xA0]+', ' ', 'g'), ' '), '') AS '\0'
    FROM ({LATEST_CUSTOMER_RECORDS_SQL}))
SELECT customer_id, name,
       IF({_IS_EMAIL_SQL.format("email")}, {_LOWERED_SQL.format("email")}, NULL) AS email,
       address, {_LOWERED_SQL.format("status")} AS status, load_date
FROM tidied"""


def learned_validity_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming amounts against outlier bounds fitted on each source table's silver rows."""
    group_cols = ["source_table"]
    amount_col = "some_measure_column"
    fitted = quality.fit_outlier_bounds(
        read_table(spark, data_dir, "silver_records"), group_cols, amount_col
    )
    bounds = create_table_from(fitted, "bounds").read()
    changes = read_table(spark, data_dir, "source_changes")
    scored = quality.score_amounts(changes, bounds, group_cols, amount_col)
    return scored.select(
        "change_id", "source_table", "lower_bound", "upper_bound", "verdict"
    )


AMOUNT_VERDICTS_SQL = """
WITH training AS (
    SELECT source_table, some_measure_column AS amount FROM silver_records
    WHERE isfinite(some_measure_column) AND some_measure_column > 0),
bounds AS (
    SELECT source_table, exp(avg(ln(amount)) - 4 * stddev_samp(ln(amount))) AS lower_bound,
           exp(avg(ln(amount)) + 4 * stddev_samp(ln(amount))) AS upper_bound
    FROM training GROUP BY ALL HAVING count(DISTINCT amount) > 1)
SELECT change_id, source_table, lower_bound, upper_bound,
       CASE WHEN lower_bound IS NULL OR coalesce(isnan(some_measure_column), true) THEN 'unscored'
            WHEN some_measure_column < lower_bound THEN 'low'
            WHEN some_measure_column > upper_bound THEN 'high' ELSE 'normal' END AS verdict
FROM source_changes LEFT JOIN bounds USING (source_table)"""


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer ids to entities by clustering ids linked through shared emails."""
    records = read_table(spark, data_dir, "customer_files")
    customer_emails = records.select(
        "customer_id", normalize_email("email").alias("email")
    )
    return resolve_entities(customer_emails, "customer_id", "email")


CUSTOMER_ENTITIES_SQL = f"""
WITH RECURSIVE claims AS (
    SELECT DISTINCT customer_id, {_LOWERED_SQL.format("trim(email, ' ')")} AS email
    FROM customer_files WHERE customer_id IS NOT NULL),
usable AS (FROM claims WHERE {_IS_EMAIL_SQL.format("email")}),
labels (customer_id, entity_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM claims
    UNION ALL
    SELECT customer_id, min(offer)
    FROM (SELECT email, min(entity_id) AS offer FROM labels NATURAL JOIN usable GROUP BY email)
    JOIN usable USING (email) JOIN recurring.labels held USING (customer_id)
    WHERE offer < held.entity_id GROUP BY customer_id)
SELECT *, count(*) OVER (PARTITION BY entity_id) AS entity_size FROM labels"""


def _new_quarantine_router(spark: SparkSession) -> QuarantineRouter:
    return QuarantineRouter(new_table(spark, "accepted"), new_table(spark, "rejected"))
