"""Strict parsing of CSV records (RFC 4180), each against its own header.

Spark's CSV reader applies one column order to all files and silently repairs invalid quoting, so
it can neither handle columns reordered upstream nor identify malformed lines.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from laketier.functions.columns import if_else
from laketier.functions.text import null_if_empty

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?!\z)(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def parse_header(header: Column) -> Column:
    """Split a header line into lowercase column names, preserving their order."""
    return split(lower(header), ",")


def is_valid_record(line: Column, header: Column) -> Column:
    """Check that a line is non-empty, correctly quoted and has as many fields as the header."""
    return line.rlike(_RECORD_PATTERN) & (
        size(_split_fields(line)) == size(parse_header(header))
    )


def parse_csv_fields(line: Column, header: Column) -> Column:
    """Parse a line into a map from column name to unquoted value, with null for empty fields.

    Returns null if the line fails ``is_valid_record``. Duplicate column names keep the first value.
    """
    record = struct(
        parse_header(header).alias("names"), _split_fields(line).alias("cells")
    )
    # Bind the record to a lambda variable so Spark does not split it again for each reference.
    return when(
        line.rlike(_RECORD_PATTERN), transform(array(record), _record_to_map)[0]
    )


def _split_fields(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"))


def _record_to_map(record: Column) -> Column:
    names, cells = record["names"], record["cells"]
    distinct_names = array_distinct(names)
    first_cells = transform(
        distinct_names, lambda name: cells[array_position(names, name) - 1]
    )
    # The per-name lookup is slow, so use it only when the header has duplicate names.
    selected_cells = if_else(size(distinct_names) == size(names), cells, first_cells)
    fields = map_from_arrays(distinct_names, transform(selected_cells, _unquote))
    return when(size(names) == size(cells), fields)


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return null_if_empty(when(cell.startswith('"'), unquoted).otherwise(cell))
