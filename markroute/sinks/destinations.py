"""Destination tables for routed branches, with at-least-once, exactly-once or deduplicating writes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from markroute.operators.columns import format_rows
from markroute.operators.joins import select_new_rows_in_batch
from markroute.session import get_shuffle_partitions
from markroute.sinks.append import ExistingTable, open_table
from markroute.sinks.days import (
    MAX_LOCATED_ROWS,
    collect_distinct_days,
    build_range_filter,
)
from markroute.sources.inline import create_empty_df
from markroute.sources.tables import table_scan

StoredColumns = Mapping[str, str] | Sequence[str]


@dataclass(frozen=True)
class Load:
    """Metadata for one write to the destinations: a micro-batch or a full batch run.

    ``n_rows`` is the row count of the destination's branch, if already known.
    """

    writer_id: str = ""
    batch_id: int = 0
    may_be_retry: bool = True
    n_rows: int | None = None


class Destination:
    """Appends one branch to an existing table with at-least-once semantics: a retried load is appended again.

    ``columns`` lists the columns to write, or maps each target column to its source column.
    """

    def __init__(self, table: str, columns: StoredColumns):
        self.table = table
        self.columns = (
            dict(columns)
            if isinstance(columns, Mapping)
            else {name: name for name in columns}
        )

    def open(self, df: DataFrame) -> ExistingTable:
        """Open the table, or raise ``DestinationError`` if it is missing or incompatible with ``df``."""
        return open_table(df.sparkSession, self.table, self._shape(df, Load()).schema)

    def write(self, df: DataFrame, load: Load) -> None:
        table = self.open(df)
        if load.may_be_retry:
            table.recover(df.sparkSession)
        table.append(self._still_missing(self._shape(df, load), load))

    def _shape(self, df: DataFrame, load: Load) -> DataFrame:
        return format_rows(df, self.columns)

    def _still_missing(self, df: DataFrame, load: Load) -> DataFrame:
        return df


class ExactlyOnceDestination(Destination):
    """Writes each row of a stream exactly once, even if a micro-batch is replayed. Input duplicates are preserved.

    The table needs two extra columns, ``writer_id string`` and ``batch_id bigint``, which identify the rows written
    by a failed attempt. Partitioning by them avoids a full table scan on startup.
    ``key`` must be a non-null target column whose value is shared only by duplicates of the same row.
    """

    def __init__(self, table: str, columns: StoredColumns, key: str = "message_id"):
        super().__init__(table, columns)
        self.key = key

    def _shape(self, df: DataFrame, load: Load) -> DataFrame:
        metadata_columns = {
            "writer_id": F.lit(load.writer_id),
            "batch_id": F.lit(load.batch_id).cast("bigint"),
        }
        return format_rows(df, {**self.columns, **metadata_columns})

    def _still_missing(self, df: DataFrame, load: Load) -> DataFrame:
        if not load.may_be_retry:
            return df
        is_same_load = (F.col("writer_id") == load.writer_id) & (
            F.col("batch_id") == load.batch_id
        )
        stored_df = table_scan(df.sparkSession, self.table).filter(is_same_load)
        if stored_df.isEmpty():
            return df
        # The failed attempt may have committed only some of its files, so compare row counts.
        # Join on the key alone, since the restarted job may have read updated labels.
        stored_counts_df = stored_df.groupBy(self.key).agg(
            F.count("*").alias("_stored")
        )
        counts_df = (
            df.groupBy(df.columns)
            .agg(F.count("*").alias("_due"))
            .join(stored_counts_df, self.key, "left")
        )
        return _replicate_rows(
            counts_df.withColumn("_copies", F.col("_due") - F.zeroifnull("_stored"))
        ).select(df.columns)


class DistinctDestination(Destination):
    """Deduplicates on ``key`` regardless of how often or how late duplicates arrive, making writes idempotent.

    Rows with the same key must be identical, and concurrent writers are not supported. If ``day`` names the
    table's partition column, a load is compared only with the partitions it touches. Files are sorted by
    key to enable data skipping for small loads.
    """

    def __init__(
        self,
        table: str,
        columns: StoredColumns,
        key: str = "message_id",
        day: str | None = None,
    ):
        super().__init__(table, columns)
        self.key = key
        self.day = day

    def _still_missing(self, df: DataFrame, load: Load) -> DataFrame:
        new_df = select_new_rows_in_batch(
            df, self._stored_near(df, load), self.key, load.n_rows
        )
        if self.day is None:
            return new_df.sortWithinPartitions(self.key)
        return new_df.hint("rebalance", self.day).sortWithinPartitions(
            self.day, self.key
        )

    def _stored_near(self, df: DataFrame, load: Load) -> DataFrame:
        """Read the table, pruned to the key ranges and partitions that may contain duplicates of rows in ``df``."""
        stored_df = table_scan(df.sparkSession, self.table)
        # isEmpty() lists all of the table's files, so a stream checks only on its first batch (the backlog).
        if load.batch_id == 0 and stored_df.isEmpty():
            return create_empty_df(df.sparkSession, stored_df.schema)
        may_be_small = load.n_rows is None or load.n_rows <= MAX_LOCATED_ROWS
        if may_be_small and isinstance(df.schema[self.key].dataType, IntegralType):
            keys = (
                df.select(self.key)
                .dropna()
                .limit(MAX_LOCATED_ROWS + 1)
                .toArrow()[0]
                .to_pylist()
            )
            stored_df = (
                stored_df.filter(build_range_filter(self.key, keys))
                if len(keys) <= MAX_LOCATED_ROWS
                else stored_df
            )
        if (
            self.day is not None
            and (days := collect_distinct_days(df.select(self.day))) is not None
        ):
            stored_df = stored_df.filter(
                F.col(self.day).cast("string").isin(days) | F.col(self.day).isNull()
            )
        return stored_df


def _replicate_rows(df: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Replicate each row ``_copies`` times, splitting large counts across tasks to avoid skew."""
    chunk_offsets = F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(chunk_size))
    chunks_df = df.filter("_copies > 0").withColumn("_start", F.explode(chunk_offsets))
    copy_indices = F.sequence(
        F.lit(1), F.least(F.col("_copies") - F.col("_start"), F.lit(chunk_size))
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks_df.columns
    )
    return repartitioned_df.withColumn("_copy", F.explode(copy_indices))
