"""Batch sources built from in-memory values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def inline_rows(
    spark: SparkSession, values: Iterable, column: str = "mark int"
) -> DataFrame:
    """Create a DataFrame with one row per value, keeping duplicates. ``column`` is a ``"name type"`` DDL string."""
    return spark.createDataFrame([(value,) for value in values], column)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .filter(F.lit(False))
        .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    )
