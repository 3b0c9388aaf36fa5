"""Grade definitions shared by all jobs: routes, the label scale and log templates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markroute.operators.columns import parse_keys
from markroute.operators.lookup import (
    Lookup,
    inline_lookup,
    lookup_entries,
    lookup_view,
)
from markroute.operators.routing import route
from markroute.operators.taps import route_log_tap, sampled_route_log_tap
from markroute.sinks.destinations import Destination
from markroute.sources.tables import table_scan

# Route names, and the marks that map to the low and high routes.
LOW = "low_mark"
HIGH = "high_mark"
UNMATCHED = "unmatched"
INVALID = "invalid"
LOW_MARKS = (1, 2, 3)
HIGH_MARKS = (4, 5)

# The built-in lookup from mark to word.
WORDS = {1: "one", 2: "two", 3: "three"}

# Log templates for the decoding jobs and for each route in the routing jobs.
DECODED_LOG_TEMPLATE = "This is the output: {}"
ROUTE_LOG_TEMPLATES = {
    LOW: 'The customer was "{}" :(',
    HIGH: 'The customer was "{}" :)',
}

# The default low and high destinations have a single "mark" column, which stores the label, not the number.
LABEL_ONLY_COLUMNS = {"mark": "satisfaction"}
ID_AND_LABEL_COLUMNS = {"message_id": "message_id", **LABEL_ONLY_COLUMNS}

# Table schemas for exactly-once writes of ID_AND_LABEL_COLUMNS and for writes deduplicated by message.
EXACTLY_ONCE_SCHEMA = (
    "message_id bigint, mark string, writer_id string, batch_id bigint"
)
DISTINCT_SCHEMA = "message_id bigint, satisfaction string, publish_day date"

Scale = Lookup | DataFrame | str


def build_word_lookup() -> Lookup:
    return inline_lookup(WORDS, "mark int, word string")


def load_scale(
    spark: SparkSession, scale: Scale, *, skip_wide_marks: bool = False
) -> Lookup:
    """Read a scale table once into a lookup from ``mark`` to ``satisfaction``. A ``Lookup`` is returned unchanged.

    Raises ``InvalidLookupError`` if a label is null, or if a mark is null, duplicated or overflows 32 bits.
    Overflowing marks can never match a message, so ``skip_wide_marks`` drops those rows instead of raising.
    """
    if isinstance(scale, Lookup):
        return scale
    table = table_scan(spark, scale) if isinstance(scale, str) else scale
    entries = lookup_entries(table, "mark", "satisfaction")
    if skip_wide_marks:
        entries = entries.filter("problem IS DISTINCT FROM 'key_overflow'")
    labels = entries.selectExpr(
        "entry_key AS mark", "entry_value AS satisfaction", "problem"
    )
    return lookup_view(labels, "mark", problem="problem")


def grade_conditions(mark: Column) -> dict[str, Column]:
    """Return the low and high route predicates. They use lists, not thresholds: 0 is not low, and 6 is not high."""
    return {LOW: mark.isin(*LOW_MARKS), HIGH: mark.isin(*HIGH_MARKS)}


def route_marks(df: DataFrame) -> DataFrame:
    """Assign each row a route based on ``mark``: low, high, invalid if null, otherwise unmatched."""
    mark = F.col("mark")
    return route(
        df, {**grade_conditions(mark), INVALID: mark.isNull()}, unmatched=UNMATCHED
    )


def extract_grades(messages: DataFrame) -> DataFrame:
    """Return the deliveries whose payload is a low or high mark, adding ``mark``, ``route`` and ``is_low``."""
    mark = F.col("mark")
    return route(parse_keys(messages), grade_conditions(mark)).withColumn(
        "is_low", mark.isin(*LOW_MARKS)
    )


def deduplicate_messages(deliveries: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per ``message_id`` with the given columns.

    Redeliveries are exact duplicates, so ``distinct`` is sufficient: each task deduplicates locally
    before the shuffle, and only the selected columns are shuffled.
    """
    return deliveries.select("message_id", *columns).distinct()


def publish_day() -> Column:
    return F.col("publish_time").cast("date").alias("publish_day")


def log_grades(
    labelled: DataFrame, sample_rates: Mapping[str, float] | None = None
) -> DataFrame:
    """Log the low and high rows with their route's template, sampling per route if ``sample_rates`` is given."""
    if sample_rates is None:
        return route_log_tap(labelled, ROUTE_LOG_TEMPLATES, "satisfaction")
    return sampled_route_log_tap(
        labelled, ROUTE_LOG_TEMPLATES, "satisfaction", sample_rates, "message_id"
    )


def resolve_grade_destinations(
    tables: Mapping[str, str | Destination], messages: DataFrame
) -> dict[str, Destination]:
    """Resolve table names to default destinations: low and high store the label, other routes the full message."""
    if unknown_routes := set(tables) - {LOW, HIGH, UNMATCHED, INVALID}:
        raise ValueError(f"There are no branches named {sorted(unknown_routes)}.")

    def build_destination(name: str, table: str) -> Destination:
        return Destination(
            table, LABEL_ONLY_COLUMNS if name in (LOW, HIGH) else messages.columns
        )

    return {
        name: build_destination(name, table) if isinstance(table, str) else table
        for name, table in tables.items()
    }
