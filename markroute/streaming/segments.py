"""Stream enrichment from the respondents table, which may be far too large to broadcast."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from markroute.operators.lookup import lookup_replace, lookup_view
from markroute.sinks.destinations import Destination, Load
from markroute.sources.inline import create_empty_df
from markroute.storage import cached
from markroute.streaming.writers import start_foreach_batch

SEGMENTED_SCHEMA = "message_id bigint, segment string, is_match boolean"


def start_segmenting(
    feed: DataFrame,
    respondents: DataFrame,
    destination: Destination | str,
    checkpoint: str,
    *,
    strict: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Append each delivery's ``message_id``, its respondent's ``segment`` and ``is_match`` to an existing table.

    ``respondents`` is snapshotted once per run and must have unique ids. With ``strict``, a
    message with a null or unknown respondent fails the query.
    """
    template_df = create_empty_df(
        feed.sparkSession, StructType.fromDDL(SEGMENTED_SCHEMA)
    )
    if isinstance(destination, str):
        destination = Destination(destination, template_df.columns)
    destination.open(template_df)
    segment_lookup = lookup_view(
        respondents.select("respondent_id", "segment"), "respondent_id"
    )

    def write_batch(batch: DataFrame, load: Load) -> None:
        with cached(batch) if segment_lookup.is_large else nullcontext(batch) as df:
            enriched = lookup_replace(
                df,
                segment_lookup,
                "respondent_id",
                strict=strict,
                matched_as="is_match",
            )
            destination.write(enriched, load)

    return start_foreach_batch(
        feed.select("message_id", "respondent_id"),
        write_batch,
        [destination.table],
        checkpoint,
        every,
    )
