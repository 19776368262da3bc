"""Ingestion and profiling of the recorded JSON and CSV customer feeds, which have schema drift."""

import json
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    json_object_keys,
    lit,
    regexp_extract,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType, VariantType

from laketier.functions.clock import period_number
from laketier.functions.columns import column_named
from laketier.functions.json_lines import select_json_fields
from laketier.functions.shapes import create_empty_df
from laketier.operators import drift
from laketier.plans.dimension_load import CUSTOMER_SCHEMA
from laketier.queries.recordings import (
    CUTOFFS,
    DELIVERY_SQL,
    MID_MONTH,
    RUN_TIMES,
    TextRecording,
    deliver,
    landed_file_name,
    line_separator,
    read_table,
    recorded_lines,
    create_table_from,
    write_text,
)
from laketier.sources.schemas import SchemaStore
from laketier.sources.scratch import materialize, scratch_folder
from laketier.sources.table import Table
from laketier.streaming.ingest import (
    FILE_FORMATS,
    CsvRecordBatch,
    IngestSource,
    JsonRecordBatch,
    SchemaDriftPolicy,
    RecordBatch,
    SchemaDriftError,
    build_schema,
)
from laketier.streaming.landing import ARRIVAL_ORDER

_PROMOTED_SCHEMA = StructType(
    [StructField("phone", StringType()), StructField("loyalty_points", LongType())]
)

_DECLARED_SQL = str(CUSTOMER_SCHEMA.names)
_CUSTOMER_SQL = ", ".join(CUSTOMER_SCHEMA.names)
_INTEGER_SQL = "IF(regexp_full_match({0}, '-?[0-9]+'), try_cast({0} AS BIGINT), NULL)"
_TIME_SQL = r"""
    IF(regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
       timezone('UTC', try_cast({0} AS TIMESTAMP)), NULL)"""

# Shared CTEs: objects (well-formed lines), entries (their fields) and customers (typed rows).
JSON_CUSTOMERS_SQL = f"""
WITH parsed AS (
    SELECT *, IF(json_valid(raw_line), raw_line, 'null')::JSON AS doc FROM customer_json),
objects AS (
    FROM parsed
    WHERE json_type(doc) = 'OBJECT' AND len(json_keys(doc)) = list_unique(json_keys(doc))),
entries AS (
    SELECT line_id, file_name, landed_at, e.key, e.type,
           IF(e.type = 'VARCHAR', e.value ->> '$', NULL) AS text,
           {_INTEGER_SQL.format("(e.value ->> '$')")} AS number,
           {_TIME_SQL.format("text")} AS time
    FROM objects, json_each(doc) e),
customers AS (
    SELECT line_id, o.file_name, o.landed_at,
           max(number) FILTER (key = 'customer_id') AS customer_id,
           max(text) FILTER (key = 'name') AS name,
           max(text) FILTER (key = 'email') AS email,
           max(text) FILTER (key = 'address') AS address,
           max(text) FILTER (key = 'status') AS status,
           max(time) FILTER (key = 'load_date') AS load_date,
           coalesce(list(key ORDER BY key) FILTER (type != 'NULL' AND CASE
               WHEN key = 'customer_id' THEN number IS NULL
               WHEN key = 'load_date' THEN time IS NULL
               ELSE text IS NULL OR key NOT IN {_DECLARED_SQL} END), []) AS rescued
    FROM objects o LEFT JOIN entries USING (line_id) GROUP BY line_id, o.file_name, o.landed_at)"""

# Shared CTEs: cells (named fields of the well-formed lines) and customers (typed rows).
CSV_CUSTOMERS_SQL = f"""
WITH split AS (
    SELECT *, string_split(lower(header_line), ',') AS names,
           regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM customer_csv
    WHERE raw_line != '' AND regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+')),
numbered AS (
    SELECT line_id, file_name, landed_at, names, unnest(names) AS column_name,
           unnest(fields) AS field, generate_subscripts(names, 1) AS place
    FROM split WHERE len(names) = len(fields)),
cells AS (
    SELECT line_id, file_name, landed_at, column_name,
           nullif(IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') AS text,
           {_INTEGER_SQL.format("text")} AS number, {_TIME_SQL.format("text")} AS time
    FROM numbered WHERE place = list_position(names, column_name)),
customers AS (
    SELECT line_id, file_name, landed_at,
           max(number) FILTER (column_name = 'customer_id') AS customer_id,
           max(text) FILTER (column_name = 'name') AS name,
           max(text) FILTER (column_name = 'email') AS email,
           max(text) FILTER (column_name = 'address') AS address,
           max(text) FILTER (column_name = 'status') AS status,
           max(time) FILTER (column_name = 'load_date') AS load_date
    FROM cells GROUP BY ALL)"""


def stream_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream JSON Lines files into typed rows, routing malformed lines to a quarantine table."""
    return _ingest_text(read_table(spark, data_dir, "customer_json"), "json")


TYPED_JSON_LINES_SQL = (
    f"{JSON_CUSTOMERS_SQL} SELECT file_name, {_CUSTOMER_SQL} FROM customers"
)


def stream_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV files into typed rows, parsing each file with its own header."""
    return _ingest_text(read_table(spark, data_dir, "customer_csv"), "csv")


TYPED_CSV_LINES_SQL = (
    f"{CSV_CUSTOMERS_SQL} SELECT file_name, {_CUSTOMER_SQL} FROM customers"
)


def drift_rescue_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every JSON line with the fixed customer schema, keeping mismatches as rescued data."""
    ingested_df = _ingest_lines(
        read_table(spark, data_dir, "customer_json"),
        JsonRecordBatch,
        SchemaDriftPolicy.RESCUE,
    )
    return ingested_df.select(
        col("row_id").alias("line_id"),
        *CUSTOMER_SCHEMA.names,
        drift.MALFORMED,
        drift.rescued_field_names().alias("rescued_fields"),
        drift.RESCUED,
    )


RESCUED_JSON_FIELDS_SQL = f"""{JSON_CUSTOMERS_SQL}
SELECT line_id, {_CUSTOMER_SQL}, rescued IS NULL AS is_malformed,
       IF(len(rescued) > 0, array_to_string(rescued, ','), NULL) AS rescued_fields
FROM customer_json LEFT JOIN customers USING (line_id)"""


def drift_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the CSV columns added by schema evolution. Their values are null in older rows."""
    lines_df = read_table(spark, data_dir, "customer_csv")
    valid_df = _ingest_lines(
        lines_df, CsvRecordBatch, SchemaDriftPolicy.ADD_COLUMNS
    ).where(~col(drift.MALFORMED))
    base_columns = (
        *CUSTOMER_SCHEMA.names,
        *ARRIVAL_ORDER,
        drift.RESCUED,
        drift.MALFORMED,
    )
    cells = [
        struct(lit(drift.sent_name(field)), column_named(field.name))
        for field in valid_df.schema
        if field.name not in base_columns
    ]
    cell_type = "struct<column_name:string,cell_value:string>"
    cell_array = array(*(cell.cast(cell_type) for cell in cells)).cast(
        f"array<{cell_type}>"
    )
    return valid_df.select(col("row_id").alias("line_id"), inline(cell_array))


ADDED_CELLS_SQL = f"""{CSV_CUSTOMERS_SQL},
added AS (SELECT list(DISTINCT column_name) FROM cells WHERE column_name NOT IN {_DECLARED_SQL}),
grid AS (SELECT line_id, unnest((FROM added)) AS column_name FROM customers)
SELECT line_id, column_name, text AS cell_value
FROM grid LEFT JOIN cells USING (line_id, column_name)"""


def drift_add_columns_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value of the added JSON fields, from its new typed column or the rescued data."""
    root = scratch_folder(spark, "json")
    lines_df = read_table(spark, data_dir, "customer_json")
    target = Table(spark, f"{root}/target")
    quarantine = Table(spark, f"{root}/malformed")
    recording = TextRecording(lines_df, f"{root}/landing", MID_MONTH)
    for _ in recording.deliveries():
        source = IngestSource(
            recording.feed(),
            JsonRecordBatch,
            CUSTOMER_SCHEMA,
            SchemaDriftPolicy.ADD_COLUMNS,
        )
        source.drain(target.append, f"{root}/checkpoint", quarantine)

    ingested_df = target.read()
    added_fields = [
        field for field in ingested_df.schema if drift.INFERRED in field.metadata
    ]
    types_by_name = {
        drift.sent_name(field): _column_type(field) for field in added_fields
    }
    type_map = from_json(lit(json.dumps(types_by_name)), "map<string,string>")

    def build_rescued_cell(name: Column) -> Column:
        field_json = select_json_fields(col(drift.RESCUED), array(name))
        value = regexp_extract(field_json, r'(?s)^\{"(?:[^"\\]|\\.)*+":(.*)\}$', 1)
        return _cell(name, type_map[name], is_rescued=True, json_value=value)

    rescued_cells = transform(json_object_keys(drift.RESCUED), build_rescued_cell)
    cells = concat(
        coalesce(rescued_cells, array()), array(*map(_typed_cell, added_fields))
    )
    unpivoted_df = ingested_df.select(
        col("row_id").alias("line_id"), inline(array_compact(cells))
    )
    return unpivoted_df.where(~col("field_name").isin(CUSTOMER_SCHEMA.names))


ADDED_JSON_VALUES_SQL = f"""{JSON_CUSTOMERS_SQL},
added AS (
    SELECT line_id, landed_at, e.key, e.id AS place, e.value ->> '$' AS text, list_filter([
               IF(e.type LIKE '%BIGINT' AND try_cast(text AS BIGINT) IS NOT NULL, 'bigint', NULL),
               IF(e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(try_cast(text AS DOUBLE)),
                  'double', NULL),
               CASE e.type WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
                           WHEN 'OBJECT' THEN 'nested' WHEN 'ARRAY' THEN 'nested' END
           ], lambda kind: kind IS NOT NULL) AS fits
    FROM objects, json_each(doc) e WHERE e.type != 'NULL' AND e.key NOT IN {_DECLARED_SQL}),
firsts AS (
    SELECT key, landed_at FROM added WHERE lower(key) NOT IN {_DECLARED_SQL}
    QUALIFY row_number() OVER (PARTITION BY lower(key) ORDER BY landed_at, line_id, place) = 1),
kinds(kind, rank) AS (
    VALUES ('bigint', 1), ('double', 2), ('boolean', 3), ('string', 4), ('nested', 5)),
types AS (
    SELECT key, kind FROM firsts JOIN added USING (key, landed_at), kinds GROUP BY key, kind, rank
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY count_if(kind IN fits) DESC, rank) = 1)
SELECT line_id, key AS field_name, kind AS column_type,
       NOT coalesce(kind IN fits, false) AS is_rescued,
       IF(NOT is_rescued AND kind IN ('bigint', 'boolean', 'string'), text, NULL) AS text_value,
       IF(NOT is_rescued AND kind = 'double', try_cast(text AS DOUBLE), NULL) AS double_value
FROM added LEFT JOIN types USING (key)"""


def drift_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of three CSV deliveries when the first unknown column fails the load."""
    lines_df = read_table(spark, data_dir, "customer_csv")
    root = scratch_folder(spark, "strict")
    target = Table(spark, f"{root}/target")
    feed = recorded_lines(lines_df, f"{root}/landing")
    source = IngestSource(feed, CsvRecordBatch, CUSTOMER_SCHEMA, SchemaDriftPolicy.FAIL)
    last_accepted, unknown_columns = 0, []
    try:
        for delivery_number in deliver(lines_df, f"{root}/landing"):
            source.drain(target.append, f"{root}/checkpoint")
            last_accepted = delivery_number
    except SchemaDriftError as error:
        unknown_columns = error.columns

    ingested_df = (
        target.read()
        if target.exists()
        else create_empty_df(spark, "landed_at timestamp")
    )
    counts_df = ingested_df.groupBy(
        period_number("landed_at", CUTOFFS).alias("delivery")
    ).count()
    deliveries_df = spark.range(1, len(RUN_TIMES) + 1).selectExpr("int(id) AS delivery")
    is_accepted = col("delivery") <= last_accepted
    is_rejected = col("delivery") == last_accepted + 1
    outcome = (
        when(is_accepted, "landed")
        .when(is_rejected, "refused")
        .otherwise("not_reached")
    )
    return deliveries_df.join(counts_df, "delivery", "left").select(
        "delivery",
        outcome.alias("outcome"),
        coalesce("count", lit(0)).alias("lines_stored"),
        when(is_rejected, ",".join(unknown_columns)).alias("new_columns"),
    )


DELIVERY_OUTCOMES_SQL = f"""
WITH lines AS (SELECT *, {DELIVERY_SQL} AS delivery FROM customer_csv),
names AS (
    SELECT DISTINCT delivery, unnest(string_split(lower(header_line), ',')) AS name FROM lines),
unknown AS (FROM names WHERE name NOT IN {_DECLARED_SQL}),
deliveries AS (
    SELECT range::INT AS delivery, (SELECT min(delivery) FROM unknown) AS refused FROM range(1, 4))
SELECT delivery,
       CASE WHEN delivery = refused THEN 'refused'
            WHEN delivery > refused THEN 'not_reached' ELSE 'landed' END AS outcome,
       IF(delivery >= refused, 0, (SELECT count(*) FROM lines WHERE delivery = d.delivery))
           AS lines_stored,
       (SELECT string_agg(name, ',' ORDER BY name) FROM unknown
        WHERE delivery = d.delivery AND delivery = refused) AS new_columns
FROM deliveries d"""


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type per file and overall, and save the overall schema."""
    lines_df = read_table(spark, data_dir, "customer_csv")
    types_df = drift.infer_csv_column_types(lines_df, "file_name")
    overall_types_df = types_df.selectExpr(
        "column_name", "overall_type AS column_type"
    ).distinct()
    SchemaStore(spark, scratch_folder(spark, "schema")).save(
        build_schema(overall_types_df)
    )
    return types_df


INFERRED_TYPES_SQL = rf"""{CSV_CUSTOMERS_SQL},
types AS (
    SELECT file_name, column_name, count(text) AS filled_values,
           CASE count(text)
               WHEN 0 THEN 'string'
               WHEN count(number) THEN 'bigint'
               WHEN count(*) FILTER (regexp_full_match(text, '-?\d+(\.\d+)?')) THEN 'double'
               WHEN count(*) FILTER (lower(text) IN ('true', 'false')) THEN 'boolean'
               WHEN count(time) THEN 'timestamp' ELSE 'string' END AS type
    FROM cells GROUP BY column_name, ROLLUP (file_name))
SELECT f.file_name, column_name, f.filled_values, f.type AS file_type, o.type AS overall_type
FROM types f JOIN types o USING (column_name)
WHERE f.file_name IS NOT NULL AND o.file_name IS NULL"""


def infer_json_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type that fits all values of each JSON field, and save the schema."""
    types_df = materialize(
        drift.infer_json_column_types(read_table(spark, data_dir, "customer_json"))
    )
    SchemaStore(spark, scratch_folder(spark, "schema")).save(build_schema(types_df))
    return types_df


INFERRED_JSON_TYPES_SQL = f"""{JSON_CUSTOMERS_SQL}
SELECT key AS column_name,
       CASE count(*) FILTER (type != 'NULL')
           WHEN count(text) THEN 'string'
           WHEN count(number) FILTER (type != 'VARCHAR') THEN 'bigint'
           WHEN count(*) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
           WHEN count(*) FILTER (type = 'BOOLEAN') THEN 'boolean'
           ELSE 'variant' END AS column_type
FROM entries GROUP BY key"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON feed's fields and value types, with counts and first and last seen times."""
    lines_df = read_table(spark, data_dir, "customer_json")
    profile_df = drift.profile_json_fields(lines_df, "file_name", "landed_at")
    return profile_df.withColumn(
        "is_declared", col("field_name").isin(CUSTOMER_SCHEMA.names)
    )


JSON_FIELD_USAGE_SQL = f"""{JSON_CUSTOMERS_SQL}
SELECT key AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(type)
            ELSE 'number' END AS json_type,
       count(*) AS line_count, count(DISTINCT file_name) AS file_count,
       min(landed_at) AS first_seen, max(landed_at) AS last_seen,
       key IN {_DECLARED_SQL} AS is_declared
FROM entries GROUP BY ALL"""


def rescued_field_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table, then promote ``phone`` and ``loyalty_points`` from rescued data to columns."""
    lines_df = read_table(spark, data_dir, "customer_json")
    # Store declared fields as variants so that only undeclared fields are rescued.
    variant_schema = StructType(
        [StructField(name, VariantType()) for name in CUSTOMER_SCHEMA.names]
    )
    table = create_table_from(
        drift.conform_json(lines_df, variant_schema).where(~col(drift.MALFORMED)),
        "customers",
    )
    table.replace(drift.promote_rescued(table.read(), _PROMOTED_SCHEMA))
    still_rescued = drift.rescued_field_names().alias("still_rescued")
    return table.read().select("line_id", *_PROMOTED_SCHEMA.names, still_rescued)


PROMOTED_FIELDS_SQL = f"""{JSON_CUSTOMERS_SQL}
SELECT line_id, max(text) FILTER (key = 'phone') AS phone,
       max(number) FILTER (key = 'loyalty_points') AS loyalty_points,
       string_agg(key, ',' ORDER BY key) FILTER (
           type != 'NULL' AND key NOT IN {_DECLARED_SQL}
           AND NOT (key = 'phone' AND text IS NOT NULL)
           AND NOT (key = 'loyalty_points' AND number IS NOT NULL)) AS still_rescued
FROM objects LEFT JOIN entries USING (line_id) GROUP BY line_id"""


def _column_type(field: StructField) -> str:
    return (
        "nested" if field.dataType == VariantType() else field.dataType.simpleString()
    )


def _typed_cell(field: StructField) -> Column:
    """Build the cell struct for an added column, or null where the column is null."""
    value = column_named(field.name)
    column_type = _column_type(field)
    kwargs_by_type = {
        "nested": {"json_value": to_json(value)},
        "double": {"double_value": value},
    }
    value_kwargs = kwargs_by_type.get(column_type, {"text_value": value.cast("string")})
    cell = _cell(
        lit(drift.sent_name(field)), lit(column_type), is_rescued=False, **value_kwargs
    )
    return when(value.isNotNull(), cell)


def _cell(
    name: Column, column_type: Column, is_rescued: bool, **values: Column
) -> Column:
    value_types = {
        "text_value": "string",
        "double_value": "double",
        "json_value": "string",
    }
    return struct(
        name.alias("field_name"),
        column_type.alias("column_type"),
        lit(is_rescued).alias("is_rescued"),
        *(
            values.get(key, lit(None)).cast(dtype).alias(key)
            for key, dtype in value_types.items()
        ),
    )


def _ingest_text(lines_df: DataFrame, file_format: str) -> DataFrame:
    """Write recorded lines as text files in two deliveries, and stream them into a typed table."""
    spark = lines_df.sparkSession
    separator = line_separator(lines_df)
    root = scratch_folder(spark, file_format)
    bronze = Table(spark, f"{root}/bronze")
    quarantine = Table(spark, f"{root}/malformed")
    open_feed, batch_cls = FILE_FORMATS[file_format]
    source = IngestSource(
        open_feed(spark, f"{root}/landing", separator), batch_cls, CUSTOMER_SCHEMA
    )
    for _ in deliver(
        lines_df, f"{root}/landing", MID_MONTH, partial(write_text, separator=separator)
    ):
        source.drain(bronze.append, f"{root}/checkpoint", quarantine)
    file_name = landed_file_name("source_file").alias("file_name")
    return bronze.read().select(file_name, *CUSTOMER_SCHEMA.names)


def _ingest_lines(
    lines_df: DataFrame, batch_cls: type[RecordBatch], on_drift: SchemaDriftPolicy
) -> DataFrame:
    """Stream recorded lines, with their IDs, into one table in two deliveries."""
    spark = lines_df.sparkSession
    root = scratch_folder(spark, "lines")
    target = Table(spark, f"{root}/target")
    source = IngestSource(
        recorded_lines(lines_df, f"{root}/landing"),
        batch_cls,
        CUSTOMER_SCHEMA,
        on_drift,
    )
    for _ in deliver(lines_df, f"{root}/landing", MID_MONTH):
        source.drain(target.append, f"{root}/checkpoint")
    return target.read()
