"""Fan-out writes: each branch of a routed DataFrame is written to its own table."""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markroute.functions.names import unique_column_name
from markroute.session import run_concurrently
from markroute.sinks.append import check_distinct_tables
from markroute.sinks.destinations import Destination, Load
from markroute.storage import cached, passing_scratch_path

Destinations = Mapping[str, Destination]

# Limit the write tasks for a small branch, or every batch would add one tiny file per input partition.
_MIN_ROWS_PER_TASK = 250_000
# Shuffle a branch only if that reduces its file count by at least this factor.
_MIN_GAIN_FACTOR = 4
# Every branch scans the whole cache, so above this many branches the rows are staged to partitioned files instead.
_MAX_CACHED_BRANCHES = 8


def check_destinations(routed: DataFrame, destinations: Destinations) -> None:
    """Raise ``DestinationError`` if any destination is missing, is incompatible, or shares its table with another."""
    check_distinct_tables(
        {name: destination.open(routed) for name, destination in destinations.items()}
    )


def get_required_columns(destinations: Destinations) -> list[str]:
    """The columns that routed rows need in order to be written: ``route`` and whatever a destination stores."""
    stored_columns = (
        name
        for destination in destinations.values()
        for name in destination.columns.values()
    )
    return list(dict.fromkeys(["route", *stored_columns]))


def write_branches(
    routed: DataFrame, destinations: Destinations, load: Load
) -> dict[str, int]:
    """Write a micro-batch to already validated destinations, and return the row count of each branch.

    The rows are computed once, before the first write, so taps log once and a failing strict step
    leaves every table untouched. The tables are then written concurrently, and each commits independently.
    """
    write_fn = (
        _write_from_cache
        if len(destinations) <= _MAX_CACHED_BRANCHES
        else _write_from_staging
    )
    return write_fn(_filter_to_destinations(routed, destinations), destinations, load)


def routed_append(routed: DataFrame, destinations: Destinations) -> dict[str, int]:
    """Append each branch of a batch of any size to the destination of the same name, and return the row counts.

    All destinations are validated before any is written. Branches without a destination are dropped.
    """
    check_destinations(routed, destinations)
    return _write_from_staging(
        _filter_to_destinations(routed, destinations),
        destinations,
        Load(writer_id=uuid.uuid4().hex),
    )


def _filter_to_destinations(routed: DataFrame, destinations: Destinations) -> DataFrame:
    return routed.filter(F.col("route").isin(*destinations)).select(
        get_required_columns(destinations)
    )


def _write_from_cache(
    rows: DataFrame, destinations: Destinations, load: Load
) -> dict[str, int]:
    with cached(rows):
        route_partitions_df = rows.select(
            "route", F.spark_partition_id().alias("partition")
        )
        route_stats = (
            route_partitions_df.groupBy("route")
            .agg(F.count("*"), F.max("partition"))
            .collect()
        )
        row_counts = {name: count for name, count, _ in route_stats}
        n_partitions = 1 + max(
            (max_partition_id for _, _, max_partition_id in route_stats), default=0
        )
        # Coalescing also reduces scan parallelism, so size it by the total row count rather than a single branch.
        n_scan_tasks = min(
            n_partitions, math.ceil(sum(row_counts.values()) / _MIN_ROWS_PER_TASK)
        )

        def write_branch(name: str) -> None:
            branch_df = rows.filter(F.col("route") == name)
            n_files = math.ceil(row_counts[name] / _MIN_ROWS_PER_TASK)
            should_repartition = _MIN_GAIN_FACTOR * n_files <= n_scan_tasks
            branch_df = (
                branch_df.repartition(n_files)
                if should_repartition
                else branch_df.coalesce(n_scan_tasks)
            )
            destinations[name].write(branch_df, replace(load, n_rows=row_counts[name]))

        run_concurrently(rows.sparkSession, write_branch, row_counts)
    return {name: row_counts.get(name, 0) for name in destinations}


def _write_from_staging(
    rows: DataFrame, destinations: Destinations, load: Load
) -> dict[str, int]:
    """Stage the rows partitioned by branch, so that each destination's write scans only its own partition."""
    spark = rows.sparkSession
    partition_col = unique_column_name("_branch", rows)
    # Partition by the route's hash, because its name may be empty or too long for a folder name.
    hashed_df = rows.withColumn(partition_col, F.md5("route"))
    with passing_scratch_path(spark, "branches") as path:
        hashed_df.write.parquet(path, partitionBy=partition_col)
        staged_df = spark.read.schema(hashed_df.schema).parquet(path)
        row_counts = dict(staged_df.groupBy("route").count().collect())

        def write_branch(name: str) -> None:
            branch_df = staged_df.filter(F.col(partition_col) == F.md5(F.lit(name)))
            destinations[name].write(
                branch_df.coalesce(math.ceil(row_counts[name] / _MIN_ROWS_PER_TASK)),
                load,
            )

        run_concurrently(spark, write_branch, row_counts)
    return {name: row_counts.get(name, 0) for name in destinations}
