"""Strict parsing of strings into typed values.

A plain cast accepts padding, signs, partial dates and words such as ``today``. These parsers
accept only the expected format and return null for anything else.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# The accepted format for each data type.
_INTEGER_PATTERN = r"-?[0-9]+"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(\.[0-9]+)?"
_BOOLEAN_PATTERN = r"(?i:true|false)"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTION_PATTERN = r"(\.[0-9]{1,6})?"


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, or return null if it is not valid for that type."""
    match data_type:
        case StringType():
            return text
        case TimestampType():
            return parse_timestamp(text)
        case TimestampNTZType():
            pattern = _TIMESTAMP_PATTERN
        case DateType():
            pattern = _DATE_PATTERN
        case BooleanType():
            pattern = _BOOLEAN_PATTERN
        case IntegralType():
            pattern = _INTEGER_PATTERN
        case DecimalType(scale=scale):
            pattern = rf"{_INTEGER_PATTERN}(\.(?=[0-9])[0-9]{{0,{scale}}}0*)?"
        case FractionalType():
            pattern = _DECIMAL_PATTERN
        case _:
            return lit(None).cast(data_type)
    return _null_unless_matches(text, pattern).try_cast(data_type)


def parse_timestamp(text: Column, fraction: bool = False) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, or return null if it is invalid.

    ``fraction`` allows up to six fractional-second digits.
    """
    matched_text = _null_unless_matches(
        text, _TIMESTAMP_PATTERN + _FRACTION_PATTERN if fraction else _TIMESTAMP_PATTERN
    )
    return concat(matched_text, lit("Z")).try_cast("timestamp")


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)
