"""Data quality: validation rules, schema enforcement, text normalization and outlier detection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    expr,
    isnan,
    isnull,
    lit,
    log,
    stddev_samp,
    when,
)
from pyspark.sql.types import DateType, StructType

from laketier.functions.clock import utc_date
from laketier.functions.columns import all_of, column_named, is_true, is_finite, listed
from laketier.functions.text import ascii_lower, normalize_email, normalize_whitespace
from laketier.operators.skew import lookup_join

# Maps rule names to conditions (Column or SQL string). A rule that evaluates to null fails.
Rules = Mapping[str, Column | str]


def passes_rules(rules: Rules) -> Column:
    """Return whether a row satisfies all rules; never null, and true if there are no rules."""
    return all_of(_evaluate_rule(rule) for rule in rules.values())


def failed_rules(rules: Rules) -> Column:
    """Return the comma-separated names of the rules a row fails, or null if it passes them all."""
    failed_names = [when(~_evaluate_rule(rule), name) for name, rule in rules.items()]
    return listed(array(*failed_names).cast("array<string>"))


def split_valid(df: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows, adding ``failed_rules`` to the invalid ones."""
    is_valid = passes_rules(rules)
    invalid_df = df.where(~is_valid).withColumn("failed_rules", failed_rules(rules))
    return df.where(is_valid), invalid_df


def enforce_schema(df: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows conformed to ``schema``, and the rejected rows with their raw values.

    Undeclared columns are dropped, missing columns are filled with nulls and mismatched types are
    cast. A row is rejected if a required value is null or a cast fails; ``faulty_columns`` lists
    the failing columns.
    """
    conformed_cols, checks = [], {}
    for field in schema:
        raw_value = column_named(field.name) if field.name in df.columns else lit(None)
        is_timestamp = (field.name, "timestamp") in df.dtypes
        if is_timestamp and field.dataType == DateType():
            cast_value = utc_date(raw_value)
        else:
            cast_value = raw_value.try_cast(field.dataType)
        conformed_cols.append(cast_value.alias(field.name))
        checks[field.name] = cast_value.isNotNull() | (
            raw_value.isNull() & lit(field.nullable)
        )
    valid_df, rejected_df = split_valid(df, checks)
    return valid_df.select(*conformed_cols), rejected_df.withColumnRenamed(
        "failed_rules", "faulty_columns"
    )


def standardize_text(
    df: DataFrame,
    plain: Sequence[str] = (),
    codes: Sequence[str] = (),
    emails: Sequence[str] = (),
) -> DataFrame:
    """Normalize whitespace in all given columns, lowercase ``codes``, null invalid ``emails``."""
    return df.withColumns(
        {name: normalize_whitespace(name) for name in plain}
        | {name: ascii_lower(normalize_whitespace(name)) for name in codes}
        | {name: normalize_email(normalize_whitespace(name)) for name in emails}
    )


def fit_outlier_bounds(
    training_df: DataFrame,
    group_cols: Sequence[str],
    amount_col: str,
    num_stddevs: float = 4.0,
) -> DataFrame:
    """Compute the outlier thresholds ``lower_bound`` and ``upper_bound`` for each group.

    Amounts are assumed to be log-normal, and the bounds are ``num_stddevs`` standard deviations
    from the mean on the log scale. Groups without two distinct positive amounts get no bounds.
    """
    amount = col(amount_col)
    log_mean = avg(log(amount))
    margin = num_stddevs * stddev_samp(log(amount))
    return (
        training_df.where((amount > 0) & is_finite(amount))
        .groupBy(*group_cols)
        .agg(
            exp(log_mean - margin).alias("lower_bound"),
            exp(log_mean + margin).alias("upper_bound"),
            (F.min(amount) < F.max(amount)).alias("varies"),
        )
        .where("varies")
        .drop("varies")
    )


def score_amounts(
    df: DataFrame, bounds_df: DataFrame, group_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """Add each row's outlier bounds and its ``verdict``: low, normal, high or unscored."""
    amount = col(amount_col)
    verdict = (
        when(isnull("lower_bound") | amount.isNull() | isnan(amount), "unscored")
        .when(amount < col("lower_bound"), "low")
        .when(amount > col("upper_bound"), "high")
        .otherwise("normal")
    )
    return lookup_join(df, bounds_df, group_cols).withColumn("verdict", verdict)


def _evaluate_rule(rule: Column | str) -> Column:
    return is_true(expr(rule) if isinstance(rule, str) else rule)
