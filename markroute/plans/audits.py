"""Data quality reports for the message feed, lookups, routing rules and destination tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markroute.operators.as_of import as_of_join
from markroute.operators.columns import parse_keys
from markroute.operators.lookup import lookup_entries
from markroute.operators.ranking import top_n_per_group
from markroute.operators.routing import (
    union_branches,
    route_by_rules,
    resolve_rule_matches,
    rule_view,
)
from markroute.plans.grades import (
    HIGH,
    INVALID,
    LOW,
    UNMATCHED,
    extract_grades,
    deduplicate_messages,
    publish_day,
    route_marks,
)
from markroute.plans.upkeep import invert_scale


def reconcile_deliveries(messages: DataFrame) -> DataFrame:
    """Count total deliveries, deliveries per route and redeliveries for each publish day."""
    per_message = (
        parse_keys(messages)
        .groupBy(publish_day(), "message_id", "mark")
        .agg(F.count("*").alias("copies"))
    )
    aliases = {
        LOW: "n_low",
        HIGH: "n_high",
        UNMATCHED: "n_unmatched",
        INVALID: "n_invalid",
    }
    copies = F.col("copies")
    return (
        route_marks(per_message)
        .groupBy("publish_day")
        .agg(
            F.sum(copies).alias("n_rows"),
            *(
                F.sum(F.when(F.col("route") == name, copies).otherwise(0)).alias(alias)
                for name, alias in aliases.items()
            ),
            F.sum(copies - 1).alias("n_redelivered"),
        )
    )


def reconcile_with_feed(
    messages: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the expected, stored, missing and surplus rows in each route's table per publish day.

    The tables must have a ``message_id`` column. Counts are compared per message, so a missing row and a duplicate
    do not cancel out. Stored IDs that the feed never sent to that route are reported as surplus with a null day.
    """
    expected = (
        extract_grades(messages)
        .filter(F.col("route").isin(*tables))
        .select("route", "message_id", publish_day())
    )
    stored = union_branches(
        {name: table.select("message_id") for name, table in tables.items()}
    )
    per_message = (
        expected.unionByName(stored, allowMissingColumns=True)
        .groupBy("route", "message_id")
        .agg(
            F.max("publish_day").alias("day"),
            F.count("publish_day").alias("due"),
            F.count_if(F.col("publish_day").isNull()).alias("stored"),
        )
    )
    return per_message.groupBy("route", F.col("day").alias("publish_day")).agg(
        F.sum("due").alias("n_due"),
        F.sum("stored").alias("n_stored"),
        F.expr("sum(greatest(due - stored, 0))").alias("n_lost"),
        F.expr("sum(greatest(stored - due, 0))").alias("n_surplus"),
    )


def top_invalid_payloads(messages: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most frequent invalid payloads per channel, to help identify faulty producers."""
    invalid = deduplicate_messages(
        parse_keys(messages).filter("mark IS NULL"), "channel", "payload"
    )
    counts = invalid.groupBy("channel", "payload").agg(F.count("*").alias("n_messages"))
    ranked = top_n_per_group(
        counts, ["channel"], [F.desc("n_messages"), F.asc_nulls_first("payload")], top_n
    )
    return ranked.select("channel", "place", "payload", "n_messages")


def find_missing_lookup_keys(
    messages: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the message keys missing from each lookup, with message counts and first and last seen times.

    ``lookups`` maps a lookup name to a DataFrame of its key column, named as in the parsed messages.
    The feed is scanned once and aggregated by key before the join, so hot keys cause no skew.
    """
    bigint_keys = (
        F.col(keys.columns[0]).cast("bigint").alias(name)
        for name, keys in lookups.items()
    )
    key_stats = (
        deduplicate_messages(parse_keys(messages), "publish_time", *bigint_keys)
        .unpivot("publish_time", list(lookups), "lookup_name", "missing_key")
        .dropna(subset="missing_key")
        .groupBy("lookup_name", "missing_key")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
    )
    lookup_keys = (
        keys.select(F.lit(name), "*").toDF("lookup_name", "missing_key")
        for name, keys in lookups.items()
    )
    return key_stats.join(
        reduce(DataFrame.union, lookup_keys),
        ["lookup_name", "missing_key"],
        "left_anti",
    )


def validate_outlet_scales(outlet_scales: DataFrame) -> DataFrame:
    """Report whether each outlet's scale is a valid lookup, with counts of invalid rows and duplicate keys."""
    entries = lookup_entries(
        outlet_scales.filter("outlet_id IS NOT NULL"), "mark", "satisfaction"
    )
    # Group invalid rows under the null key, which no valid row has.
    per_key = entries.groupBy(
        "outlet_id", F.when(F.col("problem").isNull(), F.col("entry_key")).alias("key")
    ).agg(
        F.count("*").alias("rows"),
        (F.min("entry_value") != F.max("entry_value")).alias("labels_differ"),
    )
    is_valid_key = F.col("key").isNotNull()
    per_outlet = per_key.groupBy("outlet_id").agg(
        F.sum("rows").alias("n_rows"),
        F.sum(F.when(is_valid_key, 0).otherwise(F.col("rows"))).alias("n_bad_rows"),
        F.count("key").alias("n_keys"),
        F.count_if(is_valid_key & (F.col("rows") > 1)).alias("n_repeated_keys"),
        F.count_if(is_valid_key & F.col("labels_differ")).alias("n_conflicting_keys"),
    )
    return per_outlet.withColumn(
        "usable", F.expr("n_bad_rows = 0 AND n_repeated_keys = 0")
    )


def rule_change_impact(
    messages: DataFrame, rules: DataFrame, live: str = "live", draft: str = "draft"
) -> DataFrame:
    """Count the valid deliveries and distinct marks that would move from each live route to each draft route.

    Deliveries are aggregated by mark first, so both rule sets are applied to the counts instead of the full feed.
    """
    counts = _count_deliveries_per_mark(messages)
    for column, rule_set in {"live_route": live, "draft_route": draft}.items():
        routed = route_by_rules(counts, rule_view(rules, rule_set), unmatched=UNMATCHED)
        counts = routed.withColumnRenamed("route", column).drop("rule_id")
    return counts.groupBy("live_route", "draft_route").agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_marks")
    )


def rule_coverage(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the deliveries each rule matches, and those it matches first in its rule set, to find unused rules.

    The ``verdict`` is ``active`` if the rule routes a delivery, ``idle`` if it only routes marks absent from the feed,
    ``shadowed`` if earlier rules match all its marks, and ``empty`` if it lists no marks.
    """
    matches = resolve_rule_matches(rules).join(
        _count_deliveries_per_mark(messages), "mark", "left"
    )
    per_rule = matches.groupBy("rule_id").agg(
        F.sum("count").alias("n_listed"),
        F.sum(F.when(F.col("wins"), F.col("count"))).alias("n_won"),
        F.bool_or("wins").alias("wins_any"),
    )
    wins_any = F.col("wins_any")
    verdict = (
        F.when(F.col("n_won") > 0, "active")
        .when(wins_any, "idle")
        .when(~wins_any, "shadowed")
        .otherwise("empty")
    )
    count_columns = (F.zeroifnull(name).alias(name) for name in ("n_listed", "n_won"))
    return rules.join(per_rule, "rule_id", "left").select(
        "rule_id", "rule_set", "route", *count_columns, verdict.alias("verdict")
    )


def _count_deliveries_per_mark(messages: DataFrame) -> DataFrame:
    return parse_keys(messages).filter("mark IS NOT NULL").groupBy("mark").count()


def scale_edit_reach(messages: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each scale edit with the number of messages published while it was in effect for their mark."""
    valid = parse_keys(messages).filter("mark IS NOT NULL")
    labelled = as_of_join(
        deduplicate_messages(valid, "mark", "publish_time"),
        edits,
        "mark",
        "publish_time",
        traffic=valid,
    )
    counts = labelled.groupBy("edit_id").agg(F.count("*").alias("n_messages"))
    return edits.join(counts, "edit_id", "left").withColumn(
        "n_messages", F.zeroifnull("n_messages")
    )


def count_stored_labels(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of the destination tables by ``route`` and label, which is stored in ``mark``."""
    stored = union_branches(
        {name: table.select("mark") for name, table in tables.items()}
    )
    return stored.groupBy("route", "mark").agg(F.count("*").alias("n_rows"))


def audit_stored_labels(tables: Mapping[str, DataFrame], scale: DataFrame) -> DataFrame:
    """Map the labels in each route's table back to marks and check that they were routed correctly.

    Each label gets a ``verdict`` of ``ok``, ``misrouted``, ``unknown_label`` or ``null_label``.
    """
    counts = count_stored_labels(tables).withColumnRenamed("mark", "stored_label")
    expected_routes = route_marks(invert_scale(scale)).selectExpr(
        "satisfaction AS stored_label", "mark AS scale_mark", "route AS proper_route"
    )
    verdict = (
        F.when(F.col("stored_label").isNull(), "null_label")
        .when(F.col("scale_mark").isNull(), "unknown_label")
        .when(F.col("proper_route") == F.col("route"), "ok")
        .otherwise("misrouted")
    )
    return counts.join(expected_routes, "stored_label", "left").select(
        "route", "stored_label", "n_rows", "scale_mark", verdict.alias("verdict")
    )
