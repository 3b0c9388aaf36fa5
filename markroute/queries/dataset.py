"""Readers for a directory of grade tables, and scratch tables for sandboxed job runs."""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from markroute.operators.routing import union_branches
from markroute.plans.grades import HIGH, LOW
from markroute.sources.feeds import read_file_stream
from markroute.sources.inline import create_empty_df
from markroute.sources.schemas import TABLE_SCHEMAS
from markroute.sources.tables import table_scan
from markroute.storage import make_folder, new_scratch_path
from markroute.streaming.writers import build_stream_writer


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return table_scan(spark, table_path(data_dir, name), schema=TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_routed(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the two destination tables that include message ids, keyed by route."""
    return {
        LOW: read_table(spark, data_dir, "routed_low"),
        HIGH: read_table(spark, data_dir, "routed_high"),
    }


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_file_stream(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def run_stream_to_completion(stream: DataFrame) -> DataFrame:
    """Run a stream over all available input, and return its output as a batch DataFrame."""
    spark = stream.sparkSession
    run_dir = new_scratch_path(spark, "stream")
    build_stream_writer(stream, f"{run_dir}/checkpoint", None).start(
        f"{run_dir}/rows", format="parquet"
    ).awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{run_dir}/rows")


class Sandbox:
    """Context manager that provides catalog tables and a checkpoint location in scratch space.

    The tables are dropped from the catalog on exit. Their files remain until the application ends, so
    DataFrames returned by :meth:`read` stay readable.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = new_scratch_path(spark, "run")
        self.checkpoint = f"{self.folder}/checkpoint"
        self._tables: list[str] = []
        self._partitioned: set[str] = set()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for table in self._tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def empty_table(self, schema: str, partitioned_by: str | None = None) -> str:
        table = self._new_name()
        partition_sql = f"PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
        location = make_folder(self.spark, f"{self.folder}/{table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({schema}) USING parquet {partition_sql} LOCATION :at",
            {"at": location},
        )
        if partitioned_by:
            self._partitioned.add(table)
        return table

    def empty_tables(
        self, routes: Iterable[str], schema: str, partitioned_by: str | None = None
    ) -> dict[str, str]:
        return {route: self.empty_table(schema, partitioned_by) for route in routes}

    def table_of(self, rows: DataFrame, partitioned_by: str | None = None) -> str:
        table = self._new_name()
        rows.write.saveAsTable(
            table,
            format="parquet",
            partitionBy=partitioned_by,
            path=f"{self.folder}/{table}",
        )
        if partitioned_by:
            self._partitioned.add(table)
        return table

    def read(self, table: str) -> DataFrame:
        rows = table_scan(self.spark, table)
        if table not in self._partitioned:
            return rows
        # Partitions are resolved lazily through the catalog, so read them by path to stay valid after the drop.
        partition_dirs = defaultdict(set)
        for file_path in map(unquote, rows.inputFiles()):
            partition_dirs[re.match(rf".*/{table}[^/]*", file_path)[0]].add(
                file_path.rpartition("/")[0]
            )
        scans = (
            self.spark.read.schema(rows.schema)
            .option("basePath", base_path)
            .parquet(*paths)
            for base_path, paths in partition_dirs.items()
        )
        return reduce(
            DataFrame.unionByName, scans, create_empty_df(self.spark, rows.schema)
        )

    def read_branches(self, tables: Mapping[str, str]) -> DataFrame:
        """Union the tables of all routes, adding the route name as a ``route`` column."""
        return union_branches(
            {route: self.read(table) for route, table in tables.items()}
        )

    def _new_name(self) -> str:
        self._tables.append(f"markroute_{uuid.uuid4().hex[:16]}")
        return self._tables[-1]
