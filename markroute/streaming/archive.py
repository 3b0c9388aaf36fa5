"""Archive the raw feed so that any job can replay it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from markroute.plans.grades import publish_day
from markroute.sinks.destinations import ExactlyOnceDestination
from markroute.sources.schemas import MESSAGE_SCHEMA
from markroute.sources.tables import is_path, table_scan
from markroute.streaming.writers import start_append, build_stream_writer


def start_archive(
    feed: DataFrame, archive: str, checkpoint: str, *, every: str | None = None
) -> StreamingQuery:
    """Store every delivery unchanged and exactly once, in a Parquet folder partitioned by ``publish_day``.

    A feed arrives roughly in time order, so each task writes to few partitions and no shuffle is needed.

    To support account erasure, the archive must be a catalog table. That table needs the message columns,
    ``publish_day``, and the ``writer_id`` and ``batch_id`` columns of an exactly-once destination.
    """
    dated_df = feed.withColumn("publish_day", publish_day())
    if not is_path(archive):
        return start_append(
            dated_df,
            ExactlyOnceDestination(archive, dated_df.columns),
            checkpoint,
            every=every,
        )
    return build_stream_writer(dated_df, checkpoint, every).start(
        archive, format="parquet", partitionBy="publish_day"
    )


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archived deliveries. Filtering on ``publish_day`` enables partition pruning."""
    schema = f"{MESSAGE_SCHEMA}, publish_day date"
    return table_scan(spark, archive, schema=schema).drop("writer_id", "batch_id")
