"""Streaming jobs that label messages and append each branch to its own existing table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from markroute.operators.columns import parse_keys
from markroute.operators.lookup import lookup_enrich
from markroute.operators.routing import Conditions, route, route_by_rules, rule_view
from markroute.plans.grades import (
    HIGH,
    INVALID,
    LOW,
    UNMATCHED,
    Scale,
    grade_conditions,
    resolve_grade_destinations,
    load_scale,
    log_grades,
    publish_day,
    route_marks,
)
from markroute.sinks.append import DestinationError
from markroute.sinks.destinations import Destination, DistinctDestination
from markroute.sinks.fan_out import Destinations, get_required_columns
from markroute.storage import materialize
from markroute.streaming.writers import start_routed_append


def start_routing(
    feed: DataFrame,
    scale: Scale,
    tables: Mapping[str, str | Destination],
    checkpoint: str,
    *,
    strict: bool = False,
    log: bool = True,
    log_rates: Mapping[str, float] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Parse, label, route, log and write a message feed.

    ``tables`` maps the ``low_mark`` and ``high_mark`` branches to destinations. Add ``unmatched`` and
    ``invalid`` to retain the remaining messages. With ``strict``, an invalid payload fails the query.
    Every low and high message is logged, unless ``log`` is false or ``log_rates`` sets per-branch sampling rates.

    A destination given by table name has at-least-once semantics: the low and high tables store the label in
    a single ``mark`` column, and the others store the full message. Pass a ``Destination`` to choose the
    columns, or an ``ExactlyOnceDestination`` to avoid duplicates after a restart.

    The scale is read once, so edits take effect on the next start, unless it is a ``RefreshingLookup``.
    """
    destinations = resolve_grade_destinations(tables, feed)
    scale_lookup = load_scale(feed.sparkSession, scale)

    def label_and_log(batch: DataFrame) -> DataFrame:
        labelled = lookup_enrich(batch, scale_lookup, "mark")
        return log_grades(labelled, log_rates) if log else labelled

    sampling_cols = [] if log_rates is None else ["message_id"]
    routed = _prune_columns(
        route_marks(parse_keys(feed, strict=strict)), destinations, *sampling_cols
    )
    return start_routed_append(
        routed, destinations, checkpoint, prepare=label_and_log, every=every
    )


def start_distinct_routing(
    feed: DataFrame,
    scale: Scale,
    low_table: str,
    high_table: str,
    checkpoint: str,
    *,
    keep: Sequence[str] = (),
    invalid_table: str | None = None,
    strict: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Route a feed and deduplicate its messages, no matter how often or how late they are redelivered.

    The tables have ``DISTINCT_SCHEMA`` plus the feed columns in ``keep``, and are partitioned by ``publish_day``.
    They act as the deduplication state: a redelivery keeps its publish time, so each batch checks only its own days.
    Streaming state would have to retain every id indefinitely, or evict some and miss late duplicates.
    """
    output_cols = ["message_id", "satisfaction", "publish_day", *keep]
    destinations: dict[str, Destination] = {
        LOW: DistinctDestination(low_table, output_cols, day="publish_day"),
        HIGH: DistinctDestination(high_table, output_cols, day="publish_day"),
    }
    if invalid_table:
        destinations[INVALID] = Destination(invalid_table, feed.columns)
    feed_with_day = feed.withColumn("publish_day", publish_day())
    scale_lookup = load_scale(feed.sparkSession, scale, skip_wide_marks=True)
    return start_routing(
        feed_with_day,
        scale_lookup,
        destinations,
        checkpoint,
        strict=strict,
        log=False,
        every=every,
    )


def start_rule_routing(
    feed: DataFrame,
    scale: Scale,
    rules: DataFrame,
    destinations: Destinations,
    checkpoint: str,
    *,
    rule_set: str = "live",
    every: str | None = None,
) -> StreamingQuery:
    """Label a feed and fan it out to one table for each route in a rule table.

    The rules and scale are read once per run. Every route in the rule set needs a destination. Invalid
    payloads and marks that match no rule are dropped.
    """
    active_rules = materialize(rules.filter(F.col("rule_set") == rule_set), "rules")
    if unmapped_rule := active_rules.filter(
        ~F.col("route").isin(*destinations)
    ).first():
        raise DestinationError(f"The route {unmapped_rule.route!r} has no destination.")
    routed = _prune_columns(
        route_by_rules(parse_keys(feed), rule_view(active_rules, rule_set)),
        destinations,
    )
    add_labels = partial(
        lookup_enrich,
        lookup=load_scale(feed.sparkSession, scale, skip_wide_marks=True),
        on="mark",
    )
    return start_routed_append(
        routed, destinations, checkpoint, prepare=add_labels, every=every
    )


def _prune_columns(
    routed: DataFrame, destinations: Destinations, *extra_cols: str
) -> DataFrame:
    """Drop unused columns early, since the optimizer cannot push projections from ``foreachBatch`` to the scan."""
    required_cols = {"mark", *extra_cols, *get_required_columns(destinations)}
    return routed.select([name for name in routed.columns if name in required_cols])


def stale_first_conditions(
    stale_after: timedelta = timedelta(hours=24),
) -> dict[str, Column]:
    """Return routing conditions that match grades published over ``stale_after`` late first, then split by mark."""
    is_stale = F.col("publish_time") - F.col("graded_at") > F.lit(stale_after)
    return {"stale": is_stale, **grade_conditions(F.col("mark"))}


def route_messages_by(messages: DataFrame, conditions: Conditions) -> DataFrame:
    """Route a batch or a stream by ordered conditions on its columns and its parsed ``mark``, keeping every row."""
    return route(parse_keys(messages), conditions, unmatched=UNMATCHED)
