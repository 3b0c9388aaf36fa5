"""Append to externally managed tables without creating, truncating or altering them.

No single Spark call does this: ``saveAsTable`` creates a missing table, and ``insertInto`` resolves columns by
position and casts them silently.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import dropwhile, takewhile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from markroute.sources.tables import is_path
from markroute.storage import list_names, qualify_path

# Hadoop's output committer commits all completed task output under its attempt ID, including output left by a
# crashed writer. Using a random attempt ID for each write avoids committing those orphaned files.
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"


class DestinationError(ValueError):
    """Raised before any write when a destination is missing or incompatible with the input."""


@dataclass(frozen=True)
class CatalogTable:
    """An existing table registered in the catalog."""

    name: str
    schema: StructType
    location: str
    format: str
    partitioned_by: tuple[str, ...]
    is_bucketed: bool

    @classmethod
    def open(cls, spark: SparkSession, name: str) -> CatalogTable:
        if not spark.catalog.tableExists(name):
            raise DestinationError(f"The table {name} does not exist.")
        description = spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", {"table": name}
        ).collect()
        metadata = {row.col_name: row.data_type for row in description}
        # DESCRIBE repeats the partition columns between this header and the next blank row.
        section = dropwhile(
            lambda label: label != "# Partition Information",
            (row.col_name for row in description),
        )
        if metadata.get("Type", "VIEW") == "VIEW":
            raise DestinationError(f"{name} is a view, not a table.")
        return cls(
            name,
            spark.table(name).schema,
            location=metadata.get("Location", name),
            format=metadata.get("Provider", "").lower(),
            partitioned_by=tuple(
                label for label in takewhile(bool, section) if not label.startswith("#")
            ),
            is_bucketed="Num Buckets" in metadata,
        )

    def append(self, df: DataFrame) -> None:
        insert_sql = f"INSERT INTO IDENTIFIER(:table) WITH ('{_ATTEMPT_ID_KEY}' = '{secrets.randbits(31)}') BY NAME"
        df.sparkSession.sql(
            insert_sql + " SELECT * FROM {rows}", {"table": self.name}, rows=df
        )

    def recover(self, spark: SparkSession) -> None:
        """Register partitions missing from the catalog, in case a writer crashed after committing its files."""
        if self.partitioned_by and self.format in (
            "parquet",
            "orc",
            "avro",
            "json",
            "csv",
        ):
            spark.catalog.recoverPartitions(self.name)


@dataclass(frozen=True)
class FolderTable:
    """An existing path-based Parquet table whose schema is inferred from its files."""

    name: str
    schema: StructType
    location: str
    partitioned_by: tuple[str, ...]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> FolderTable:
        names = list_names(spark, path)
        if not names:
            raise DestinationError(f"The table {path} does not exist.")
        if "_spark_metadata" in names:
            raise DestinationError(
                f"{path} belongs to a streaming file sink, whose readers would miss appended rows."
            )
        try:
            schema = spark.read.parquet(path).schema
        except AnalysisException as error:
            raise DestinationError(
                f"{path} holds no Parquet file that declares its columns."
            ) from error
        partitioned_by, current_dir = [], path
        while partition_dirs := [name for name in names if "=" in name]:
            partitioned_by.append(partition_dirs[0].partition("=")[0])
            current_dir = f"{current_dir}/{partition_dirs[0]}"
            names = list_names(spark, current_dir)
        return cls(path, schema, qualify_path(spark, path), tuple(partitioned_by))

    def append(self, df: DataFrame) -> None:
        writer = df.select(self.schema.names).write.option(
            _ATTEMPT_ID_KEY, secrets.randbits(31)
        )
        writer.parquet(self.name, mode="append", partitionBy=list(self.partitioned_by))

    def recover(self, spark: SparkSession) -> None:
        """No-op: a path-based table has no catalog metadata to recover."""


ExistingTable = CatalogTable | FolderTable


def open_table(
    spark: SparkSession, table: str, input_schema: StructType
) -> ExistingTable:
    """Open a table with the column names and types of ``input_schema``, in any order, or raise ``DestinationError``."""

    def normalize_schema(schema: StructType) -> list[str]:
        return sorted(
            f"{field.name.lower()} {field.dataType.simpleString()}" for field in schema
        )

    target = (FolderTable if is_path(table) else CatalogTable).open(spark, table)
    if normalize_schema(target.schema) != normalize_schema(input_schema):
        raise DestinationError(
            f"{table} has the columns {normalize_schema(target.schema)}, not {normalize_schema(input_schema)}."
        )
    return target


def check_distinct_tables(tables: Mapping[str, ExistingTable]) -> None:
    """Reject branches that share a table location, as concurrent writes would delete each other's temporary files."""
    branch_by_location: dict[str, str] = {}
    for name, table in tables.items():
        if (
            first_branch := branch_by_location.setdefault(table.location, name)
        ) != name:
            raise DestinationError(
                f"{first_branch} and {name} are both stored in {table.location}."
            )


def append_existing(df: DataFrame, table: str) -> None:
    """Append to an existing table by column name. Raises :class:`DestinationError` if it is missing or incompatible."""
    open_table(df.sparkSession, table, df.schema).append(df)
