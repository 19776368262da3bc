"""Gold aggregates, computed in full or maintained incrementally from a change feed."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    log10,
    struct,
    try_divide,
    when,
)

from laketier.functions.clock import to_micros, micros_between, utc_date, utc_hour
from laketier.functions.columns import is_finite
from laketier.operators.change_feed import row_sign

# Amounts are bucketed into bands of six orders of magnitude, each summed as a scaled decimal.
_DIGITS_PER_BAND = 6
_LOWEST_BAND = -53
_PARTIAL_AGG_COLUMNS = ("rows", "amounts", "scaled_sum", "quantities", "quantity_sum")


@dataclass(frozen=True)
class MeasureSummary:
    """Grouped average of one column (``avg_measure``) and sum of another (``total_measure``)."""

    groups: Sequence[str]
    averaged: str
    totalled: str

    def of(self, df: DataFrame) -> DataFrame:
        """Compute the full summary of ``df``, including each group's ``row_count``."""
        return df.groupBy(*self.groups).agg(
            count("*").alias("row_count"),
            avg(self.averaged).alias("avg_measure"),
            F.sum(self.totalled).alias("total_measure"),
        )

    def refreshed(self, summary: DataFrame | None, feed: DataFrame) -> DataFrame:
        """Apply a change feed to ``summary``, this method's previous result (None on the first run).

        Subtracting from a floating-point sum leaves rounding error, and adding then retracting a
        huge amount would cause catastrophic cancellation. The summary therefore stores ``tallies``,
        a short list of decimal sums per magnitude band, from which rows can be retracted exactly.
        Non-finite amounts cannot be retracted and are excluded from the average.
        """
        partials = self._tallies(feed)
        if summary is not None:
            partials = partials.unionByName(
                summary.select(*self.groups, inline("tallies"))
            )
        bands = (
            partials.groupBy(*self.groups, "band")
            .agg(*(F.sum(name).alias(name) for name in _PARTIAL_AGG_COLUMNS))
            .where(col("rows") > 0)
        )
        amount = col("scaled_sum").cast("double") * _band_scale(col("band"))
        return bands.groupBy(*self.groups).agg(
            F.sum("rows").alias("row_count"),
            try_divide(F.sum(amount), F.sum("amounts")).alias("avg_measure"),
            when(F.sum("quantities") > 0, F.sum("quantity_sum")).alias("total_measure"),
            collect_list(struct("band", *_PARTIAL_AGG_COLUMNS)).alias("tallies"),
        )

    def _tallies(self, feed: DataFrame) -> DataFrame:
        sign = row_sign()
        quantity = col(self.totalled).cast("bigint")
        amount = when(is_finite(col(self.averaged)), col(self.averaged))
        magnitude = floor(log10(F.abs(amount)) / _DIGITS_PER_BAND)
        band = greatest(magnitude, lit(_LOWEST_BAND))
        return feed.select(
            *self.groups,
            band.alias("band"),
            sign.alias("rows"),
            when(amount.isNotNull(), sign).alias("amounts"),
            (sign * amount / _band_scale(band))
            .cast("decimal(28,18)")
            .alias("scaled_sum"),
            when(quantity.isNotNull(), sign).alias("quantities"),
            (sign * quantity).alias("quantity_sum"),
        )


def count_daily_events(events: DataFrame, event_time_col: str) -> DataFrame:
    """Count ``total_events`` per UTC ``event_date``. Null event times form their own group."""
    by_date = events.groupBy(utc_date(event_time_col).alias("event_date"))
    return by_date.agg(count("*").alias("total_events"))


def count_hourly_events(
    events: DataFrame,
    event_time_col: str,
    ingest_time_col: str,
    group_cols: Sequence[str],
    late_after: timedelta,
) -> DataFrame:
    """Count ``total_events`` and ``late_events`` by event-time ``hour_start`` and ``group_cols``."""
    is_late = micros_between(event_time_col, ingest_time_col) > to_micros(late_after)
    return (
        events.where(isnotnull(event_time_col))
        .groupBy(utc_hour(event_time_col).alias("hour_start"), *group_cols)
        .agg(count("*").alias("total_events"), count_if(is_late).alias("late_events"))
    )


def sum_partial_aggregates(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine partial counts by summing all non-key columns per key."""
    count_cols = [name for name in partials.columns if name not in keys]
    return partials.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _band_scale(band: Column) -> Column:
    return F.pow(lit(10.0), band * _DIGITS_PER_BAND)
