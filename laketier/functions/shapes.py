"""Helpers for aligning DataFrames to a schema without reading any rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema.toNullable()
    return (
        spark.range(1)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any missing columns and nested fields from ``schema``, filled with nulls."""
    return df.unionByName(
        create_empty_df(df.sparkSession, schema), allowMissingColumns=True
    )


def align_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Like ``add_missing_columns``, but order columns by ``schema``, with extra columns last."""
    aligned_df = create_empty_df(df.sparkSession, schema).unionByName(
        df, allowMissingColumns=True
    )
    return with_metadata(aligned_df, df.schema)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_metadata(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply the column metadata from ``schema``, since expressions and unions drop it."""
    for field in schema:
        if field.metadata:
            df = df.withMetadata(field.name, field.metadata)
    return df
