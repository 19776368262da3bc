"""Validation of incoming rows: accept valid rows and quarantine the rest with failure reasons."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from laketier.operators.quality import Rules, enforce_schema, split_valid
from laketier.session import run_concurrently
from laketier.sources.table import Batch, Table


@dataclass(frozen=True)
class QuarantineRouter:
    """Appends each row of a batch to either the accepted table or the rejected table."""

    accepted: Table
    rejected: Table

    def by_rules(self, df: DataFrame, rules: Rules, batch: Batch | None = None) -> None:
        """Accept rows that pass all ``rules``; quarantine the rest with ``failed_rules`` added."""
        self._append(*split_valid(df, rules), batch)

    def by_schema(
        self, df: DataFrame, schema: StructType, batch: Batch | None = None
    ) -> None:
        """Accept rows conformed to ``schema``; quarantine the rest with ``faulty_columns`` added."""
        self._append(*enforce_schema(df, schema), batch)

    def _append(
        self, valid_df: DataFrame, invalid_df: DataFrame, batch: Batch | None
    ) -> None:
        writes = (self.accepted, valid_df), (self.rejected, invalid_df)
        run_concurrently(
            valid_df.sparkSession,
            [partial(table.append, df, batch) for table, df in writes],
        )
