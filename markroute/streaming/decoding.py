"""Streaming jobs that decode each message's mark to a label and log it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from markroute.operators.columns import parse_keys
from markroute.operators.lookup import Lookup, lookup_replace
from markroute.operators.routing import route
from markroute.operators.taps import route_log_tap
from markroute.plans.grades import (
    DECODED_LOG_TEMPLATE,
    INVALID,
    Scale,
    load_scale,
    build_word_lookup,
)
from markroute.streaming.writers import build_stream_writer

DECODED_ROUTE = "decoded"


def start_word_decoding(
    feed: DataFrame,
    checkpoint: str,
    *,
    output: str | None = None,
    strict: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Log the built-in ``word`` for each valid message, or ``null`` if its mark has no match.

    If ``output`` is set, results are written to that directory with ``route`` set to ``decoded``, or to
    ``invalid`` for invalid payloads. With ``strict``, an invalid payload fails the query.
    """
    return _start_decoding(
        feed, build_word_lookup(), "word", checkpoint, output, strict, every
    )


def start_label_decoding(
    feed: DataFrame,
    scale: Scale,
    checkpoint: str,
    *,
    output: str | None = None,
    strict: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Like :func:`start_word_decoding`, but look up ``satisfaction`` in a scale table that is read once per run."""
    scale_lookup = load_scale(feed.sparkSession, scale)
    return _start_decoding(
        feed, scale_lookup, "satisfaction", checkpoint, output, strict, every
    )


def read_decoded(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of a decoding stream. Each stream populates either ``word`` or ``satisfaction``."""
    schema = "message_id bigint, payload string, problem string, word string, satisfaction string, line string"
    return spark.read.schema(f"{schema}, route string").parquet(output)


def _start_decoding(
    feed: DataFrame,
    lookup: Lookup,
    label_col: str,
    checkpoint: str,
    output: str | None,
    strict: bool,
    every: str | None,
) -> StreamingQuery:
    payloads = feed.select(
        [name for name in ("message_id", "payload") if name in feed.columns]
    )
    routed = route(
        parse_keys(payloads, strict=strict),
        {DECODED_ROUTE: F.col("mark").isNotNull()},
        unmatched=INVALID,
    )
    logged = route_log_tap(
        lookup_replace(routed, lookup, "mark"),
        {DECODED_ROUTE: DECODED_LOG_TEMPLATE},
        label_col,
    )
    writer = build_stream_writer(logged, checkpoint, every)
    return (
        writer.start(output, format="parquet")
        if output
        else writer.start(format="noop")
    )
