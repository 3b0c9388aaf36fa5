"""Base class and helpers for jobs that incrementally maintain a result table from a stream."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from markroute.operators.joins import select_new_rows_in_batch
from markroute.session import SETTINGS_LOCK, session_settings
from markroute.sinks.days import time_to_cell
from markroute.sinks.merge import MergeTable
from markroute.storage import cached
from markroute.streaming.writers import build_stream_writer

BatchUpdateFn = Callable[[DataFrame, int], None]


class LiveTable(ABC):
    """A result table maintained by a stream. Its checkpoint and tables share a directory and must be kept together.

    Each micro-batch reads the tables as they were before that batch and writes its changes under its batch id.
    Replaying a batch is therefore idempotent, regardless of where the first attempt stopped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables: dict[str, MergeTable] = {}

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch. Safe to call while the stream is running."""

    def _table(self, name: str, schema: str, **table_options) -> MergeTable:
        self.tables[name] = MergeTable(
            self.spark, f"{self.folder}/{name}", schema, **table_options
        )
        return self.tables[name]

    def _seen_table(self, extra_columns: str) -> MergeTable:
        """Create the table of seen messages, partitioned by publish time because the broker's clock is reliable."""
        schema = f"message_id bigint, publish_time timestamp_ntz, {extra_columns}, publish_day date"
        return self._table(
            "seen", schema, day="publish_day", cell=time_to_cell("publish_time")
        )

    def _start(
        self,
        stream: DataFrame,
        update_fn: BatchUpdateFn,
        every: str | None,
        mode: str = "append",
    ) -> StreamingQuery:
        return (
            build_stream_writer(stream, f"{self.folder}/checkpoint", every)
            .outputMode(mode)
            .foreachBatch(update_fn)
            .start()
        )

    def _start_small_aggregate(
        self, stream: DataFrame, update_fn: BatchUpdateFn, every: str | None, mode: str
    ) -> StreamingQuery:
        """Start a low-cardinality aggregation with few shuffle partitions, since each gets its own state store."""
        with SETTINGS_LOCK, session_settings(
            stream.sparkSession, {"spark.sql.shuffle.partitions": "2"}
        ):
            return self._start(stream, update_fn, every, mode)


def insert_new_messages(seen: MergeTable, batch: DataFrame, batch_id: int) -> DataFrame:
    """Deduplicate a batch, insert the messages not already in ``seen``, and return the inserted rows.

    Duplicates of a message share the same day and cell, so only the batch's days and cells are scanned.
    """
    if batch_id == 0:
        seen.merge(batch.distinct(), batch_id)
    else:
        with cached(batch) as cached_batch:
            existing = seen.read(within=seen.reach(cached_batch), before=batch_id)
            seen.merge(
                select_new_rows_in_batch(cached_batch, existing, "message_id"), batch_id
            )
    return seen.merged_in(batch_id)
