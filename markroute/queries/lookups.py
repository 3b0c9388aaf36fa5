"""Jobs that enrich messages from the lookup tables and keep those tables up to date."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markroute.functions.times import utc_literal
from markroute.plans.enrichment import (
    with_surviving_accounts,
    enrich_messages,
    label_with_outlet_scales,
    with_segment_as_of_publish,
)
from markroute.plans.upkeep import (
    SegmentLookup,
    resolve_account_merges,
    build_segment_history,
)
from markroute.queries.dataset import read_table, read_tables
from markroute.queries.shared_sql import WITH_MESSAGES
from markroute.storage import new_scratch_path


def lookup_enrich_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each delivery with its label, its outlet's district, and its respondent's segment and home district."""
    messages, outlets, respondents = read_tables(
        spark, data_dir, "grade_messages", "outlets", "respondents"
    )
    return enrich_messages(
        messages, read_table(spark, data_dir, "mark_scale"), outlets, respondents
    )


ENRICHED_MESSAGES_SQL = f"""{WITH_MESSAGES}
SELECT message_id, m.outlet_id, m.respondent_id, mark, satisfaction, visited.district, segment,
    home.district AS home_district
FROM labelled m
LEFT JOIN outlets visited ON m.outlet_id = visited.outlet_id
LEFT JOIN respondents r ON m.respondent_id = r.respondent_id
LEFT JOIN outlets home ON r.home_outlet_id = home.outlet_id"""


def lookup_override_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label valid deliveries from outlet overrides, falling back to the common scale if missing or conflicting."""
    messages, outlet_scales = read_tables(
        spark, data_dir, "grade_messages", "outlet_scales"
    )
    return label_with_outlet_scales(
        messages, outlet_scales, read_table(spark, data_dir, "mark_scale")
    )


LABELS_WITH_OUTLET_OVERRIDES_SQL = f"""{WITH_MESSAGES},
wordings AS (
    SELECT outlet_id, mark, any_value(satisfaction) AS wording FROM outlet_scales
    GROUP BY ALL HAVING count(DISTINCT satisfaction) = 1)
SELECT message_id, m.mark, coalesce(wording, m.satisfaction) AS satisfaction,
    CASE WHEN wording IS NOT NULL THEN 'outlet' WHEN m.satisfaction IS NOT NULL THEN 'common' ELSE 'none' END
        AS label_source
FROM labelled m LEFT JOIN wordings w ON m.outlet_id = w.outlet_id AND m.mark = w.mark
WHERE m.mark IS NOT NULL"""


def lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the respondent's segment as of each message's publish time, so later edits do not change past results."""
    return with_segment_as_of_publish(
        *read_tables(
            spark, data_dir, "grade_messages", "respondents", "respondent_edits"
        )
    )


SEGMENTS_AS_OF_PUBLISH_SQL = """
WITH messages AS (SELECT DISTINCT message_id, respondent_id, publish_time FROM grade_messages),
edits AS (
    SELECT * FROM respondent_edits
    QUALIFY row_number() OVER (PARTITION BY respondent_id, edited_at ORDER BY edit_id DESC) = 1)
SELECT message_id, CASE WHEN edit_id IS NULL THEN r.segment WHEN NOT is_removal THEN e.segment END AS segment, edit_id
FROM messages m
ASOF LEFT JOIN edits e ON m.respondent_id = e.respondent_id AND m.publish_time >= e.edited_at
LEFT JOIN respondents r ON m.respondent_id = r.respondent_id"""


def lookup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history from the respondent snapshot and its edits, for point-in-time queries."""
    return build_segment_history(
        *read_tables(spark, data_dir, "respondents", "respondent_edits")
    )


SEGMENT_PERIODS_SQL = """
WITH states AS (
    SELECT * FROM respondent_edits
    QUALIFY row_number() OVER (PARTITION BY respondent_id, edited_at ORDER BY edit_id DESC) = 1
    UNION ALL BY NAME SELECT respondent_id, segment, false AS is_removal FROM respondents)
SELECT respondent_id, edited_at AS valid_from,
    lead(edited_at) OVER (PARTITION BY respondent_id ORDER BY edited_at NULLS FIRST) AS valid_to, segment, edit_id
FROM states QUALIFY NOT is_removal"""


def lookup_upsert(
    spark: SparkSession, data_dir: str, late_before: datetime = datetime(2025, 3, 17)
) -> DataFrame:
    """Upsert the edits into a copy of the respondents table. Edits made before ``late_before`` are merged last."""
    respondents, edits = read_tables(spark, data_dir, "respondents", "respondent_edits")
    is_late = F.col("edited_at") < utc_literal(late_before)
    segments = SegmentLookup(spark, new_scratch_path(spark, "segments"))
    segments.start_from(respondents)
    segments.merge_edits(edits.filter(~is_late))
    segments.merge_edits(edits.filter(is_late))
    return segments.read()


CURRENT_SEGMENTS_SQL = """
WITH deciding AS (
    SELECT * FROM respondent_edits
    QUALIFY row_number() OVER (PARTITION BY respondent_id ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT respondent_id, segment, edit_id AS last_edit_id FROM deciding WHERE NOT is_removal
UNION ALL
SELECT respondent_id, segment, NULL FROM respondents ANTI JOIN deciding USING (respondent_id)"""


def lookup_resolve_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's merge chain to its surviving account, flagging dangling references and cycles."""
    return resolve_account_merges(read_table(spark, data_dir, "respondents"))


# Traverses backwards from the end of each chain, so any unreached account is in a cycle or leads into one.
SURVIVING_ACCOUNTS_SQL = """
WITH RECURSIVE reached AS (
    SELECT respondent_id,
        if(merged_into IS NULL, 'resolved', 'dangling') AS outcome,
        if(merged_into IS NULL, respondent_id, NULL) AS final_id,
        if(merged_into IS NULL, 0, NULL) AS n_links,
        if(merged_into IS NULL, segment, NULL) AS segment
    FROM respondents WHERE merged_into IS NULL OR merged_into NOT IN (SELECT respondent_id FROM respondents)
    UNION ALL
    SELECT r.respondent_id, outcome, final_id, n_links + 1, reached.segment
    FROM respondents r JOIN reached ON r.merged_into = reached.respondent_id)
SELECT respondent_id, coalesce(outcome, 'loop') AS outcome, final_id, n_links, reached.segment
FROM respondents LEFT JOIN reached USING (respondent_id)"""


def lookup_through_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each delivery to its respondent's surviving account, so merged accounts count as one."""
    messages, respondents = read_tables(
        spark, data_dir, "grade_messages", "respondents"
    )
    return with_surviving_accounts(messages, resolve_account_merges(respondents))


DELIVERIES_BY_SURVIVING_ACCOUNT_SQL = f"""
SELECT message_id, respondent_id, final_id, segment
FROM grade_messages LEFT JOIN ({SURVIVING_ACCOUNTS_SQL}) USING (respondent_id)"""
