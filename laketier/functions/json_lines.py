"""Strict parsing of JSON objects that preserves each value's source type."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    concat,
    lit,
    map_filter,
    regexp_replace,
    schema_of_variant,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    VariantType,
)

from laketier.functions.columns import is_finite
from laketier.functions.parsing import parse_text

JSON_FIELDS_TYPE = "map<string,variant>"
# Captures the text before the next number outside a string (group 1) and the number (group 2).
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def parse_json_fields(line: Column) -> Column:
    """Parse a line's top-level fields; return null unless it is one valid object with unique keys.

    Spark's parser ignores trailing content after the first value. To detect it, the line is
    wrapped in an array with its own hash appended as a sentinel. The sentinel is the second
    element only if the line contains exactly one value.
    """
    sentinel = xxhash64(line)
    wrapped = try_parse_json(concat(lit("["), line, lit(","), sentinel, lit("]")))

    def extract_fields(parsed: Column) -> Column:
        is_single_value = try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return when(is_single_value, try_variant_get(parsed, "$[0]", JSON_FIELDS_TYPE))

    # Bind the parsed value to a lambda variable so Spark does not reparse it for each reference.
    return transform(array(wrapped), extract_fields)[0]


def select_json_fields(line: Column, field_names: Column) -> Column:
    """Project a valid JSON line to ``field_names``, preserving numeric literals exactly.

    Parsing would round long numbers and turn 12.0 into 12. To avoid this, each number is quoted
    and prefixed with a unique marker before parsing, then restored in the output.
    """
    marker = uuid.uuid4().hex
    quoted_line = regexp_replace(line, _NEXT_NUMBER_PATTERN, f'$1"{marker}$2"')
    fields = try_variant_get(try_parse_json(quoted_line), "$", JSON_FIELDS_TYPE)
    selected_fields = map_filter(
        fields, lambda name, _: array_contains(field_names, name)
    )
    return regexp_replace(to_json(selected_fields), f'"{marker}([^"]*)"', "$1")


def json_type(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, object, array or null."""
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "OBJECT", "object")
        .when(variant_type == "ARRAY", "array")
        .when(variant_type == "VOID", "null")
        .otherwise("number")
    )


def cast_json_value(
    value: Column, data_type: DataType, reads_strings: bool = True
) -> Column:
    """Cast a JSON value to ``data_type``, or return null if it is incompatible.

    Only JSON strings cast to string, and numbers with a decimal point or exponent never cast to
    integers. Objects and arrays cast only to ``variant``. With ``reads_strings``, strings are also
    parsed into the target type, and ``variant`` accepts any value.
    """
    variant_type = schema_of_variant(value)
    if isinstance(data_type, VariantType):
        is_nested = json_type(value).isin("object", "array")
        return when(variant_type != "VOID" if reads_strings else is_nested, value)
    should_parse = (variant_type == "STRING") & lit(
        reads_strings or data_type == StringType()
    )
    cast_expr = when(should_parse, parse_text(value.try_cast("string"), data_type))
    match data_type:
        case IntegralType():
            return cast_expr.when(variant_type == "BIGINT", value.try_cast(data_type))
        case DecimalType():
            return cast_expr.otherwise(parse_text(to_json(value), data_type))
        case FractionalType():
            number = value.try_cast(data_type)
            return cast_expr.when(
                (json_type(value) == "number") & is_finite(number), number
            )
        case BooleanType():
            return cast_expr.when(variant_type == "BOOLEAN", value.try_cast(data_type))
    return cast_expr
