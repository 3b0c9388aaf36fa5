"""Helpers for starting streaming queries.

Every job accepts ``every``, a trigger interval such as ``"30 seconds"``, to run until stopped. Without it, the
job processes the available data and exits, which suits scheduled runs. Both modes resume from the checkpoint.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from markroute.sinks.destinations import Destination, Load
from markroute.sinks.fan_out import Destinations, check_destinations, write_branches
from markroute.sources.inline import create_empty_df
from markroute.sources.tables import refresh_table

WriteLoadFn = Callable[[DataFrame, Load], None]

logger = logging.getLogger(__name__)


def build_stream_writer(
    stream: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream: DataFrame,
    write_fn: WriteLoadFn,
    tables: Sequence[str],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Hand each micro-batch to ``write``, with what a destination needs to recognise a replay.

    A stream runs in a session of its own, so the caller's session is told whenever ``tables`` have changed.
    """
    # The query id is stored in the checkpoint, so it changes exactly when batch ids reset.
    query_id: Future[str] = Future()
    is_first_batch_of_run = True

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal is_first_batch_of_run
        write_fn(
            batch, Load(query_id.result(), batch_id, may_be_retry=is_first_batch_of_run)
        )
        is_first_batch_of_run = False
        for table in tables:
            refresh_table(stream.sparkSession, table)

    query = (
        build_stream_writer(stream, checkpoint, every).foreachBatch(write_batch).start()
    )
    query_id.set_result(str(query.id))
    return query


def start_append(
    stream: DataFrame,
    destination: Destination | str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append a stream to an existing table. Unlike ``toTable``, this keeps the table's existing rows readable."""
    if isinstance(destination, str):
        destination = Destination(destination, stream.columns)
    destination.open(stream)
    return start_foreach_batch(
        stream, destination.write, [destination.table], checkpoint, every
    )


def start_routed_append(
    stream: DataFrame,
    destinations: Destinations,
    checkpoint: str,
    *,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    every: str | None = None,
) -> StreamingQuery:
    """Validate all destinations, then start appending each branch of a stream to the destination of the same name.

    ``prepare`` is applied to each micro-batch, which lets a large lookup salt hot keys and a refreshing lookup
    use its current version.
    """
    check_destinations(
        prepare(create_empty_df(stream.sparkSession, stream.schema)), destinations
    )

    def write_batch(batch: DataFrame, load: Load) -> None:
        row_counts = write_branches(prepare(batch), destinations, load)
        logger.info("Batch %d routed %s", load.batch_id, row_counts)

    return start_foreach_batch(
        stream,
        write_batch,
        [destination.table for destination in destinations.values()],
        checkpoint,
        every,
    )
