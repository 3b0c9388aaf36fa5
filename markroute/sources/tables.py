"""Batch table reads. A table identifier is treated as a path if it contains a slash, otherwise as a catalog name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def is_path(table: str) -> bool:
    return "/" in table


def refresh_table(spark: SparkSession, table: str) -> None:
    """Refresh a catalog table's cached file listing to pick up files added by other sessions."""
    if not is_path(table):
        spark.catalog.refreshTable(table)


def table_scan(
    spark: SparkSession,
    table: str,
    *,
    schema: str | None = None,
    format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the current contents of a table. ``schema`` and ``format`` apply only to path-based tables."""
    refresh_table(spark, table)
    reader = spark.read.options(**options)
    return (
        reader.load(table, format=format, schema=schema)
        if is_path(table)
        else reader.table(table)
    )
