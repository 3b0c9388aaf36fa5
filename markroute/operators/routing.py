"""Route rows to named branches. The branch is stored in a ``route`` column, so one pass computes all branches."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markroute.operators.lookup import Lookup, lookup_enrich, lookup_view

Conditions = Mapping[str, Column] | Iterable[tuple[str, Column]]


def route(
    df: DataFrame, conditions: Conditions, *, unmatched: str | None = None
) -> DataFrame:
    """Assign each row to the first branch whose condition is true, treating null as false.

    Pass the conditions as pairs if a branch appears more than once. Rows that match no condition go to
    the branch named by ``unmatched``, or are dropped if it is None.
    """
    route_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for name, condition in (
        conditions.items() if isinstance(conditions, Mapping) else conditions
    ):
        route_expr = route_expr.when(condition, name)
    routed = df.withColumn("route", route_expr.otherwise(unmatched))
    return routed.filter("route IS NOT NULL") if unmatched is None else routed


def resolve_rule_matches(rules: DataFrame) -> DataFrame:
    """Explode ``marks`` into one row per rule and ``mark``, flagging the rule that takes precedence in ``wins``.

    Within a rule set, the lowest ``priority`` value takes precedence, with ties broken by the lowest ``rule_id``.
    """
    matches = (
        rules.withColumn("mark", F.explode(F.array_distinct("marks")))
        .dropna(subset="mark")
        .drop("marks")
    )
    priority_window = Window.partitionBy("rule_set", "mark").orderBy(
        "priority", "rule_id"
    )
    return matches.withColumn("wins", F.row_number().over(priority_window) == 1)


def rule_view(rules: DataFrame, rule_set: str) -> Lookup:
    """Resolve one set of overlapping membership rules into a lookup from mark to ``route`` and ``rule_id``.

    Resolving overlaps up front means each routed row needs one lookup, regardless of the number of rules.
    """
    winning_rules = resolve_rule_matches(
        rules.filter(F.col("rule_set") == rule_set)
    ).filter("wins")
    return lookup_view(winning_rules.select("mark", "route", "rule_id"), "mark")


def get_rule_routes(rules: DataFrame, rule_set: str) -> list[str]:
    """Return the sorted, distinct routes in a rule set, including unreachable ones."""
    routes = rules.filter(F.col("rule_set") == rule_set).select("route").distinct()
    return sorted(row.route for row in routes.collect())


def route_by_rules(
    df: DataFrame, rules: Lookup, on: str = "mark", *, unmatched: str | None = None
) -> DataFrame:
    """Add ``route`` and ``rule_id`` from a :func:`rule_view` lookup. See :func:`route` for ``unmatched``."""
    routed = lookup_enrich(df, rules, on)
    return (
        routed.filter("route IS NOT NULL")
        if unmatched is None
        else routed.fillna({"route": unmatched})
    )


def branch(routed: DataFrame, name: str) -> DataFrame:
    """Return the rows of one branch, without the ``route`` column."""
    return routed.filter(F.col("route") == name).drop("route")


def union_branches(branches: Mapping[str, DataFrame]) -> DataFrame:
    """Union the branches, tagging each row with its branch name in ``route``. The inverse of :func:`branch`."""
    tagged_dfs = (
        df.select(F.lit(name).alias("route"), "*") for name, df in branches.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)
