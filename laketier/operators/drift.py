"""Conform records with schema drift to a declared schema, rescuing values that do not match it.

Every ``conform_*`` function returns the declared columns, the input's lineage columns, and:

``rescued_data``
    A JSON object of the non-null values with an unknown field name or a mismatched type;
    for a malformed line, the raw line. Null if there is nothing to rescue.
``is_malformed``
    Whether the record could not be parsed at all.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    array_remove,
    bit_and,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    element_at,
    exists,
    explode,
    getbit,
    is_variant_null,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    lower,
    map_filter,
    map_keys,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from laketier.functions.clock import JSON_TIMESTAMP_OPTIONS
from laketier.functions.columns import any_of, column_named, listed, quoted
from laketier.functions.csv_lines import parse_csv_fields, parse_header, is_valid_record
from laketier.functions.json_lines import (
    JSON_FIELDS_TYPE,
    parse_json_fields,
    select_json_fields,
    json_type,
    cast_json_value,
)
from laketier.functions.parsing import parse_text
from laketier.functions.shapes import with_metadata
from laketier.operators.dedup import first_per_key
from laketier.operators.skew import lookup_join
from laketier.sizing import repartition_if_needed
from laketier.sources.scratch import materialize

LINE, HEADER = "raw_line", "header_line"
RESCUED = "rescued_data"
MALFORMED = "is_malformed"
# Column metadata key for the source field name, when it differs from the column name.
SENT_AS = "sent_as"
# Column metadata key that marks the type as inferred from the data rather than declared.
INFERRED = "inferred"

# Candidate types for inference from text, narrowest first.
_INFERRED_TYPES = (LongType(), DoubleType(), BooleanType(), TimestampType())
# Candidate types for a new JSON field. If several match equally many values, the first is used.
_JSON_TYPES = (LongType(), DoubleType(), BooleanType(), StringType(), VariantType())


def sent_name(field: StructField) -> str:
    return field.metadata.get(SENT_AS, field.name)


def conform_json(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse the JSON object in each ``raw_line`` into typed columns. Names are case-sensitive.

    Declared columns also accept strings that parse as their type. Inferred columns do not.
    """

    def cast_field(field: StructField) -> Column:
        raw_value = col("_fields")[sent_name(field)]
        return cast_json_value(
            raw_value, field.dataType, reads_strings=INFERRED not in field.metadata
        )

    typed_cols = {field.name: cast_field(field) for field in schema}
    parsed = _with_fields(lines, parse_json_fields(col(LINE))).withColumns(typed_cols)
    return _with_rescued_data(parsed, schema)


def conform_csv(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse the CSV record in each ``raw_line`` into typed columns, using its ``header_line``."""
    fields = col("_fields")
    typed_cols = {
        field.name: parse_text(fields[sent_name(field)], field.dataType)
        for field in schema
    }
    parsed = _with_fields(lines, _parse_csv_line()).withColumns(typed_cols)
    return _with_rescued_data(parsed, schema).drop(HEADER)


def conform_columns(
    df: DataFrame, schema: StructType, lineage: Sequence[Column]
) -> DataFrame:
    """Conform typed columns, such as those of one Parquet schema, using only lossless casts.

    Structs are conformed field by field, so a new nested field does not affect the known ones.
    """
    typed_cols, rescued = _conform_fields(column_named, df.schema, schema)
    options = {**JSON_TIMESTAMP_OPTIONS, "ignoreNullFields": "true"}
    rescued_json = (
        to_json(_rescued_struct_or_null(rescued), options)
        if rescued
        else lit(None).cast("string")
    )
    return df.select(
        *typed_cols, *lineage, rescued_json.alias(RESCUED), lit(False).alias(MALFORMED)
    )


def rescued_field_names() -> Column:
    """Return the field names in a conformed row's rescued data, sorted and comma-separated."""
    return when(~col(MALFORMED), listed(sort_array(json_object_keys(RESCUED))))


def promote_rescued(df: DataFrame, new_columns: StructType) -> DataFrame:
    """Move values from the rescued data into the matching ``new_columns``.

    Values that cannot be cast stay in the rescued data. The operation is idempotent.
    """
    parsed = _with_fields(df, when(~col(MALFORMED), parse_json_fields(col(RESCUED))))
    values, consumed = {}, {}
    for field in new_columns:
        rescued_value = cast_json_value(
            col("_fields")[sent_name(field)], field.dataType
        )
        existing_value = (
            column_named(field.name) if field.name in df.columns else lit(None)
        )
        values[field.name] = coalesce(existing_value, rescued_value)
        consumed[sent_name(field)] = existing_value.isNull() & rescued_value.isNotNull()
    with_rescued = _rescue_remaining_fields(parsed, consumed, unread=RESCUED)
    return with_rescued.withColumns(values).drop("_fields")


def profile_json_fields(
    lines: DataFrame, file_col: str, landed_at_col: str
) -> DataFrame:
    """Return line counts, file counts and first/last seen times per top-level field and type."""
    entries = repartition_if_needed(lines).select(
        file_col, landed_at_col, explode(parse_json_fields(col(LINE)))
    )
    group_cols = [
        col("key").alias("field_name"),
        json_type(col("value")).alias("json_type"),
    ]
    return entries.groupBy(*group_cols).agg(
        count("*").alias("line_count"),
        count_distinct(file_col).alias("file_count"),
        F.min(landed_at_col).alias("first_seen"),
        F.max(landed_at_col).alias("last_seen"),
    )


def infer_json_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest ``column_type`` that fits all values of each JSON ``column_name``."""
    value = col("value")
    value_type = when(schema_of_variant(value) == "BIGINT", "bigint").otherwise(
        json_type(value)
    )
    observed_types = array_remove(sort_array(collect_set(value_type)), "null")
    column_type = """
        CASE WHEN kinds IN ('bigint', 'boolean') THEN kinds
             WHEN kinds IN ('number', 'bigint,number') THEN 'double'
             WHEN kinds IN ('string', '') THEN 'string'
             ELSE 'variant' END AS column_type"""
    return (
        repartition_if_needed(lines)
        .select(explode(parse_json_fields(col(LINE))))
        .groupBy("key")
        .agg(array_join(observed_types, ",").alias("kinds"))
        .selectExpr("key AS column_name", column_type)
    )


def infer_initial_json_types(lines: DataFrame, order: Sequence[str]) -> DataFrame:
    """Infer the ``column_type`` fitting the most initial non-null values of each ``column_name``.

    ``order`` starts with the landing time, and the initial values are all those with the earliest
    one. Of names that differ only in case, only the first seen is returned.
    """
    fields = repartition_if_needed(lines).select(
        *order, LINE, explode(parse_json_fields(col(LINE)))
    )
    sort_key = struct(*order, array_position(json_object_keys(LINE), col("key")))
    casts = (
        cast_json_value(col("value"), data_type, reads_strings=False)
        for data_type in _JSON_TYPES
    )
    counts = fields.where(~is_variant_null("value")).groupBy("key", order[0])
    counts = counts.agg(
        F.min(sort_key).alias("place"), array(*map(count, casts)).alias("fits")
    )
    first_seen = first_per_key(
        counts.withColumn("folded", lower("key")), ["folded"], ["place"]
    )
    best_index = array_position("fits", array_max("fits")).cast("int")
    column_type = element_at(
        lit([data_type.simpleString() for data_type in _JSON_TYPES]), best_index
    )
    return first_seen.select(
        col("key").alias("column_name"), column_type.alias("column_type")
    )


def find_unknown_fields(sent: DataType, declared: DataType) -> Iterator[str]:
    """Yield the dotted paths of columns and nested fields in ``sent`` but not in ``declared``."""
    if isinstance(sent, ArrayType) and isinstance(declared, ArrayType):
        yield from find_unknown_fields(sent.elementType, declared.elementType)
    elif isinstance(sent, StructType) and isinstance(declared, StructType):
        declared_types = {sent_name(field): field.dataType for field in declared}
        for field in sent:
            if field.name not in declared_types:
                yield field.name
            else:
                nested_paths = find_unknown_fields(
                    field.dataType, declared_types[field.name]
                )
                yield from (f"{field.name}.{path}" for path in nested_paths)


def get_csv_column_names(lines: DataFrame, readable_only: bool) -> DataFrame:
    """Return each distinct ``column_name`` in the headers, optionally for valid records only."""
    if readable_only:
        lines = lines.where(is_valid_record(col(LINE), col(HEADER)))
    headers = lines.select(HEADER).distinct()
    return headers.select(
        explode(parse_header(col(HEADER))).alias("column_name")
    ).distinct()


def infer_csv_column_types(lines: DataFrame, file_col: str) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, per file and across files."""
    cells = repartition_if_needed(lines).select(file_col, explode(_parse_csv_line()))
    value = col("value")
    # One bit per candidate type; the AND over a column's values keeps the types that fit them all.
    type_mask = sum(
        parse_text(value, candidate).isNotNull().cast("int") * 2**bit
        for bit, candidate in enumerate(_INFERRED_TYPES)
    )
    per_file = materialize(
        cells.groupBy(file_col, col("key").alias("column_name")).agg(
            count(value).alias("filled_values"),
            bit_and(when(value.isNotNull(), type_mask)).alias("fits"),
        )
    )
    overall = per_file.groupBy("column_name").agg(
        bit_and("fits").alias("fits_everywhere")
    )
    return lookup_join(per_file, overall, ["column_name"]).select(
        file_col,
        "column_name",
        "filled_values",
        _narrowest_type("fits").alias("file_type"),
        _narrowest_type("fits_everywhere").alias("overall_type"),
    )


def _narrowest_type(mask_col: str) -> Column:
    candidates = [
        when(getbit(mask_col, lit(bit)) == 1, candidate.simpleString())
        for bit, candidate in enumerate(_INFERRED_TYPES)
    ]
    return coalesce(*candidates, lit("string"))


def _parse_csv_line() -> Column:
    return parse_csv_fields(col(LINE), col(HEADER))


def _with_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add ``_fields`` through a generator so the optimizer cannot inline it into later filters."""
    return repartition_if_needed(df).select(
        "*", explode(array(fields)).alias("_fields")
    )


def _rescue_remaining_fields(
    parsed: DataFrame, consumed: Mapping[str, Column], unread: str
) -> DataFrame:
    """Rescue the ``_fields`` not ``consumed``, or the raw ``unread`` column if ``_fields`` is null."""
    is_json = ("_fields", JSON_FIELDS_TYPE) in parsed.dtypes
    is_null = is_variant_null if is_json else isnull
    remaining_json = (
        select_json_fields(col(unread), map_keys("_rest"))
        if is_json
        else to_json("_rest")
    )

    def should_rescue(name: Column, value: Column) -> Column:
        consumed_flags = [
            when(name == field_name, is_consumed)
            for field_name, is_consumed in consumed.items()
        ]
        return ~coalesce(*consumed_flags, lit(False)) & ~is_null(value)

    rescued_json = when(size("_rest") > 0, remaining_json)
    rescued = when(isnull("_fields"), col(unread)).otherwise(rescued_json)
    with_remaining = parsed.withColumn("_rest", map_filter("_fields", should_rescue))
    return with_remaining.withColumn(RESCUED, rescued).drop("_rest")


def _with_rescued_data(parsed: DataFrame, schema: StructType) -> DataFrame:
    consumed = {sent_name(field): isnotnull(quoted(field.name)) for field in schema}
    with_rescued = _rescue_remaining_fields(
        with_metadata(parsed, schema), consumed, unread=LINE
    )
    return with_rescued.withColumn(MALFORMED, isnull("_fields")).drop("_fields", LINE)


def _conform_fields(
    get_field: Callable[[str], Column], sent: StructType, declared: StructType
) -> tuple[list[Column], dict[str, Column]]:
    """Return the declared fields of a row or struct, and the values to rescue by source name."""
    unmatched_types = {field.name: field.dataType for field in sent}
    typed_cols, rescued = [], {}
    for field in declared:
        name, value = sent_name(field), lit(None).cast(field.dataType)
        if name in unmatched_types:
            value, rescued_value = _conform_value(
                get_field(name), unmatched_types.pop(name), field.dataType
            )
            rescued |= {} if rescued_value is None else {name: rescued_value}
        typed_cols.append(value.alias(field.name, metadata=field.metadata))
    return typed_cols, rescued | {name: get_field(name) for name in unmatched_types}


def _conform_value(
    value: Column, sent: DataType, declared: DataType
) -> tuple[Column, Column | None]:
    """Return the conformed value and the part to rescue (None if the types rule out any loss)."""
    if sent.simpleString() == declared.simpleString():
        return value, None
    if isinstance(sent, StructType) and isinstance(declared, StructType):
        typed_cols, rescued = _conform_fields(value.getField, sent, declared)
        return when(value.isNotNull(), struct(*typed_cols)), (
            _rescued_struct_or_null(rescued) if rescued else None
        )
    if isinstance(sent, ArrayType) and isinstance(declared, ArrayType):
        conform_element = partial(
            _conform_value, sent=sent.elementType, declared=declared.elementType
        )
        elements = transform(value, lambda element: conform_element(element)[0])
        if conform_element(value[0])[1] is None:
            return elements, None
        rescued = transform(value, lambda element: conform_element(element)[1])
        return elements, when(exists(rescued, isnotnull), rescued)
    converted = _cast_lossless(value, sent, declared)
    return converted, when(converted.isNull(), value)


def _rescued_struct_or_null(rescued: Mapping[str, Column]) -> Column:
    """Return the rescued values as a struct, or null if they are all null."""
    fields = (value.alias(name) for name, value in rescued.items())
    return when(any_of(map(isnotnull, rescued.values())), struct(*fields))


def _cast_lossless(value: Column, sent: DataType, declared: DataType) -> Column:
    if isinstance(sent, StringType):
        return parse_text(value, declared)
    if isinstance(sent, NumericType) and isinstance(declared, NumericType):
        converted = value.try_cast(declared)
        return when(converted.try_cast(sent) == value, converted)
    if isinstance(sent, TimestampNTZType | DateType) and declared == TimestampType():
        return concat(value.cast("timestamp_ntz").cast("string"), lit("Z")).try_cast(
            declared
        )
    return lit(None).cast(declared)
