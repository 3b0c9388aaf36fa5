"""Batch jobs that label grades and route them to their destinations."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from markroute.functions.integers import repair_int_text
from markroute.functions.times import day_overlaps, in_time_range
from markroute.operators.columns import parse_keys
from markroute.operators.joins import select_new_rows
from markroute.operators.lookup import lookup_enrich, lookup_replace
from markroute.operators.routing import branch, route
from markroute.plans.grades import (
    HIGH,
    INVALID,
    LOW,
    Scale,
    grade_conditions,
    resolve_grade_destinations,
    extract_grades,
    load_scale,
    log_grades,
    deduplicate_messages,
    publish_day,
    route_marks,
)
from markroute.session import run_concurrently
from markroute.sinks.append import append_existing, check_distinct_tables, open_table
from markroute.sinks.destinations import Destination, DistinctDestination, Load
from markroute.sinks.fan_out import check_destinations, routed_append
from markroute.sources.tables import table_scan

MERGED_SCHEMA = (
    "message_id bigint, satisfaction string, run_number int, publish_day date"
)
REPLAYED_SCHEMA = "message_id bigint, payload string, mark int, satisfaction string"


def route_messages(
    messages: DataFrame,
    scale: Scale,
    *,
    strict: bool = False,
    invalid_table: str | None = None,
    log_rates: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return the low and high messages with their ``mark``, ``route``, ``satisfaction`` and logged ``line``.

    Messages with invalid payloads are filtered out, and appended unchanged to ``invalid_table`` if it is set.
    With ``strict``, they fail the job. ``log_rates`` sets each route's log sampling rate (default: log every row).
    """
    labels = load_scale(messages.sparkSession, scale)
    routed = route_marks(parse_keys(messages, strict=strict))
    if invalid_table:
        append_existing(branch(routed, INVALID).select(messages.columns), invalid_table)
    labelled = lookup_enrich(
        routed.filter(F.col("route").isin(LOW, HIGH)).drop("problem"), labels, "mark"
    )
    return log_grades(labelled, log_rates)


def backfill(marks: DataFrame, scale: Scale, low_table: str, high_table: str) -> None:
    """Append the label of each stored integer ``mark`` to the existing table for its route.

    Each route scans the input with its own predicate pushed down, which is cheaper than caching the whole input.
    """
    conditions = grade_conditions(F.col("mark"))
    labels = load_scale(marks.sparkSession, scale)
    routed = route(lookup_enrich(marks.select("mark"), labels, "mark"), conditions)
    destinations = resolve_grade_destinations({LOW: low_table, HIGH: high_table}, marks)
    check_destinations(routed, destinations)

    def write_route(name: str) -> None:
        destinations[name].write(routed.filter(conditions[name]), Load())

    run_concurrently(marks.sparkSession, write_route, destinations)


def merge_time_range(
    messages: DataFrame,
    scale: Scale,
    low_table: str,
    high_table: str,
    *,
    run_number: int,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Insert the grades published from ``start`` up to ``end`` that are not already in the tables.

    The merge is insert-only, so ranges may overlap and an interrupted run can be retried. The tables use
    ``MERGED_SCHEMA`` and are partitioned by ``publish_day``; a run reads only the partitions in its range. As in
    :func:`backfill`, each route scans the input, since a range may be far too large to cache.
    """
    spark = messages.sparkSession
    schema = StructType.fromDDL(MERGED_SCHEMA)
    tables = {
        LOW: open_table(spark, low_table, schema),
        HIGH: open_table(spark, high_table, schema),
    }
    check_distinct_tables(tables)
    labels = load_scale(spark, scale, skip_wide_marks=True)
    grades = extract_grades(_filter_by_publish_time(messages, start, end)).select(
        "route", "message_id", "mark", publish_day()
    )

    def insert_new_rows(name: str) -> None:
        tables[name].recover(spark)
        existing = _filter_by_publish_time(
            table_scan(spark, tables[name].name), start, end
        )
        new_rows = select_new_rows(branch(grades, name), existing, "message_id").hint(
            "rebalance", "publish_day"
        )
        tables[name].append(
            lookup_replace(new_rows, labels, "mark").withColumn(
                "run_number", F.lit(run_number)
            )
        )

    run_concurrently(spark, insert_new_rows, tables)


def _filter_by_publish_time(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter on ``publish_time`` and, for partition pruning, on ``publish_day``, where those columns exist."""
    if "publish_time" in df.columns:
        df = df.filter(in_time_range(F.col("publish_time"), start, end))
    if "publish_day" in df.columns:
        df = df.filter(day_overlaps(F.col("publish_day"), start, end))
    return df


def replay_dead_letters(
    messages: DataFrame, scale: Scale, tables: Mapping[str, str | Destination]
) -> dict[str, int]:
    """Repair the invalid payloads in ``messages`` and reroute those messages.

    ``tables`` maps each route to its destination: low, high, unmatched, and invalid for unrepairable payloads.
    A destination given as a table name uses ``REPLAYED_SCHEMA``, keeps the original payload, and is
    deduplicated so that replays are idempotent.
    """
    dead_letters = deduplicate_messages(
        parse_keys(messages).filter("mark IS NULL"), "payload"
    )
    repaired = parse_keys(
        dead_letters.withColumn("repaired", repair_int_text(F.col("payload"))),
        "repaired",
    )
    labels = load_scale(messages.sparkSession, scale, skip_wide_marks=True)
    labelled = lookup_enrich(route_marks(repaired), labels, "mark")
    columns = ["message_id", "payload", "mark", "satisfaction"]
    destinations = {
        name: DistinctDestination(table, columns) if isinstance(table, str) else table
        for name, table in tables.items()
    }
    return routed_append(labelled, destinations)
