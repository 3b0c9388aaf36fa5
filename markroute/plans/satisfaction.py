"""Customer satisfaction reports. Each aggregates before joining to avoid skew from hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markroute.operators.lookup import lookup_enrich
from markroute.operators.ranking import top_n_per_group
from markroute.operators.routing import branch
from markroute.plans.grades import (
    HIGH_MARKS,
    LOW,
    LOW_MARKS,
    Scale,
    extract_grades,
    load_scale,
    deduplicate_messages,
    publish_day,
)


def weekly_satisfaction(messages: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the grade count, low grade count and mean mark per outlet and week.

    Grades from the feed and from cards are combined. Weeks start on Monday.
    """
    feed_grades = deduplicate_messages(
        extract_grades(messages), "outlet_id", "mark", publish_day()
    )
    card_grades = (
        cards.filter(F.col("mark").isin(*LOW_MARKS, *HIGH_MARKS))
        .dropna(subset="graded_on")
        .distinct()
    )
    all_grades = feed_grades.selectExpr(
        "outlet_id", "mark", "publish_day AS day"
    ).unionByName(card_grades.selectExpr("outlet_id", "mark", "graded_on AS day"))
    return all_grades.groupBy(
        "outlet_id", F.trunc("day", "week").alias("week_start")
    ).agg(
        F.count("*").alias("n_grades"),
        F.count_if(F.col("mark").isin(*LOW_MARKS)).alias("n_low"),
        F.avg("mark").alias("mean_mark"),
    )


def worst_outlets(
    messages: DataFrame, outlets: DataFrame, top_n: int = 5, min_grades: int = 20
) -> DataFrame:
    """Return each district's outlets with the highest low-grade share, among those with at least ``min_grades``."""
    low_shares = (
        deduplicate_messages(extract_grades(messages), "outlet_id", "is_low")
        .groupBy("outlet_id")
        .agg(
            F.count("*").alias("n_grades"),
            (F.count_if("is_low") / F.count("*")).alias("low_share"),
        )
        .filter(F.col("n_grades") >= min_grades)
    )
    with_district = low_shares.join(outlets.filter("district IS NOT NULL"), "outlet_id")
    ranked = top_n_per_group(
        with_district, ["district"], [F.desc("low_share"), F.asc("outlet_id")], top_n
    )
    return ranked.select(
        "district", "place", "outlet_id", "outlet_name", "n_grades", "low_share"
    )


def follow_up_list(
    messages: DataFrame, scale: Scale, respondents: DataFrame
) -> DataFrame:
    """Return contactable respondents who gave low grades, with their low grade count and latest low grade's label."""
    low_grades = deduplicate_messages(
        branch(extract_grades(messages), LOW), "respondent_id", "publish_time", "mark"
    )
    per_respondent = low_grades.groupBy("respondent_id").agg(
        F.count("*").alias("n_low"),
        F.max(F.struct("publish_time", "message_id", "mark")).alias("latest"),
    )
    contacts = respondents.filter(F.col("contact") != "").select(
        "respondent_id", "contact"
    )
    to_contact = per_respondent.join(contacts, "respondent_id").select(
        "respondent_id", "contact", "n_low", "latest.*"
    )
    labels = load_scale(messages.sparkSession, scale, skip_wide_marks=True)
    return lookup_enrich(to_contact, labels, "mark").select(
        "respondent_id", "contact", "n_low", "message_id", "satisfaction"
    )
