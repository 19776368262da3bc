"""Small helpers for building expressions over lists of columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    call_function,
    coalesce,
    expr,
    lit,
    when,
)


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Return a top-level column by its literal name, which may contain special characters."""
    return expr(quoted(name))


def if_else(condition: Column, true_value: Column, false_value: Column) -> Column:
    """Build a SQL ``IF``. Much faster to construct than ``when``, which matters on wide tables."""
    return call_function("if", condition, true_value, false_value)


def override_columns_when(
    overrides: Mapping[str, Column], condition: Column
) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that applies ``overrides`` only where ``condition`` holds."""
    return {
        name: if_else(condition, value, column_named(name))
        for name, value in overrides.items()
    }


def struct_of(columns: Iterable[str]) -> Column:
    """Pack the columns into a non-null struct that sorts by each column in order."""
    return expr(f"struct({', '.join(map(quoted, columns))})")


def order_keys_strings_last(df: DataFrame, keys: Iterable[str]) -> list[str]:
    """Move string keys to the end to speed up grouping and joins.

    Spark's sort compares an eight-byte prefix of the first key before comparing full rows.
    Numbers and timestamps differ in that prefix; strings such as names and codes mostly do not.
    """
    dtypes = dict(df.dtypes)
    return sorted(keys, key=lambda key: dtypes.get(key) == "string")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND, or return true if there are none."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR, or return false if there are none."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if none of the columns is null."""
    return expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def listed(names: Column) -> Column:
    """Join an array's non-null elements with commas, or return null if there are none."""
    return when(array_max(names).isNotNull(), array_join(names, ","))
