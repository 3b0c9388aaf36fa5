"""Data quality reports for the routing pipeline, and customer satisfaction reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markroute.plans import audits, satisfaction
from markroute.plans.grades import HIGH, LOW
from markroute.queries.dataset import read_routed, read_table, read_tables
from markroute.queries.shared_sql import (
    ROUTE_OF_MARK,
    STORED_LABELS,
    STORED_ROWS,
    WINNING_RULES,
    WITH_MESSAGES,
)

# Join key between the messages and each lookup table.
LOOKUP_KEYS = {
    "mark_scale": "mark",
    "outlets": "outlet_id",
    "respondents": "respondent_id",
}


def route_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily deliveries by route, for reconciling destination row counts against the feed."""
    return audits.reconcile_deliveries(read_table(spark, data_dir, "grade_messages"))


DELIVERIES_PER_DAY_SQL = f"""{WITH_MESSAGES}
SELECT publish_time::DATE AS publish_day, count(*) AS n_rows,
    count(*) FILTER (route = 'low_mark') AS n_low, count(*) FILTER (route = 'high_mark') AS n_high,
    count(*) FILTER (route = 'unmatched') AS n_unmatched, count(*) FILTER (route = 'invalid') AS n_invalid,
    count(*) - count(DISTINCT message_id) AS n_redelivered
FROM deliveries GROUP BY ALL"""


def invalid_payload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent invalid payloads per channel, to help identify faulty producers."""
    return audits.top_invalid_payloads(read_table(spark, data_dir, "grade_messages"))


TOP_INVALID_PAYLOADS_SQL = f"""{WITH_MESSAGES},
counts AS (SELECT channel, payload, count(*) AS n_messages FROM messages WHERE mark IS NULL GROUP BY ALL)
SELECT channel, row_number() OVER (PARTITION BY channel ORDER BY n_messages DESC, payload NULLS FIRST)::INT AS place,
    payload, n_messages
FROM counts QUALIFY place <= 10"""


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the marks, outlets and respondents that appear in messages but are missing from the lookup tables."""
    lookup_key_dfs = {
        name: read_table(spark, data_dir, name).select(key)
        for name, key in LOOKUP_KEYS.items()
    }
    return audits.find_missing_lookup_keys(
        read_table(spark, data_dir, "grade_messages"), lookup_key_dfs
    )


MISSING_KEYS_SQL = f"""{WITH_MESSAGES},
misses AS (
    SELECT 'mark_scale' AS lookup_name, mark::BIGINT AS missing_key, publish_time
    FROM messages ANTI JOIN mark_scale USING (mark)
    UNION ALL SELECT 'outlets', outlet_id, publish_time FROM messages ANTI JOIN outlets USING (outlet_id)
    UNION ALL SELECT 'respondents', respondent_id, publish_time
    FROM messages ANTI JOIN respondents USING (respondent_id))
SELECT lookup_name, missing_key, count(*) AS n_messages, min(publish_time) AS first_seen, max(publish_time) AS last_seen
FROM misses WHERE missing_key IS NOT NULL GROUP BY ALL"""


def lookup_view_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each outlet's scale as a lookup, counting invalid rows and duplicate or conflicting keys."""
    return audits.validate_outlet_scales(read_table(spark, data_dir, "outlet_scales"))


OUTLET_SCALE_CHECKS_SQL = """
WITH flagged AS (
    SELECT *, TRY_CAST(mark AS INTEGER) IS NULL OR satisfaction IS NULL AS is_bad
    FROM outlet_scales WHERE outlet_id IS NOT NULL),
per_key AS (
    SELECT outlet_id, mark, is_bad, count(*) AS n, count(DISTINCT satisfaction) AS n_labels FROM flagged GROUP BY ALL)
SELECT outlet_id, sum(n)::BIGINT AS n_rows, coalesce(sum(n) FILTER (is_bad), 0)::BIGINT AS n_bad_rows,
    count(*) FILTER (NOT is_bad) AS n_keys,
    count(*) FILTER (NOT is_bad AND n > 1) AS n_repeated_keys,
    count(*) FILTER (NOT is_bad AND n_labels > 1) AS n_conflicting_keys,
    bool_and(NOT is_bad AND n = 1) AS usable
FROM per_key GROUP BY outlet_id"""


def route_rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how traffic would shift between routes if the draft rules went live."""
    return audits.rule_change_impact(
        *read_tables(spark, data_dir, "grade_messages", "route_rules")
    )


TRAFFIC_BY_LIVE_AND_DRAFT_ROUTE_SQL = f"""{WITH_MESSAGES}, {WINNING_RULES}
SELECT coalesce(live.route, 'unmatched') AS live_route, coalesce(draft.route, 'unmatched') AS draft_route,
    count(*) AS n_rows, count(DISTINCT m.mark) AS n_marks
FROM parsed m
LEFT JOIN winning_rules live ON m.mark = live.mark AND live.rule_set = 'live'
LEFT JOIN winning_rules draft ON m.mark = draft.mark AND draft.rule_set = 'draft'
WHERE m.mark IS NOT NULL GROUP BY ALL"""


def route_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries each rule matches and actually routes, flagging shadowed, idle and empty rules."""
    return audits.rule_coverage(
        *read_tables(spark, data_dir, "grade_messages", "route_rules")
    )


TRAFFIC_PER_RULE_SQL = f"""{WITH_MESSAGES}, {WINNING_RULES},
traffic AS (SELECT mark, count(*) AS n FROM parsed GROUP BY mark)
SELECT rule_id, rule_set, route,
    (SELECT coalesce(sum(n), 0) FROM traffic WHERE list_contains(r.marks, mark))::BIGINT AS n_listed,
    (SELECT coalesce(sum(n), 0) FROM traffic JOIN winning_rules w USING (mark) WHERE w.rule_id = r.rule_id)::BIGINT
        AS n_won,
    CASE WHEN rule_id IN (SELECT rule_id FROM winning_rules JOIN traffic USING (mark)) THEN 'active'
        WHEN rule_id IN (SELECT rule_id FROM winning_rules WHERE mark IS NOT NULL) THEN 'idle'
        WHEN list_count(marks) > 0 THEN 'shadowed' ELSE 'empty' END AS verdict
FROM route_rules r"""


def scale_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages each pending scale edit would label, to assess its impact before applying it."""
    return audits.scale_edit_reach(
        *read_tables(spark, data_dir, "grade_messages", "scale_edits")
    )


MESSAGES_PER_SCALE_EDIT_SQL = f"""{WITH_MESSAGES},
in_force AS (
    SELECT message_id, edit_id FROM messages m JOIN scale_edits e ON m.mark = e.mark AND edited_at <= publish_time
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT edit_id, edited_at, mark, satisfaction, count(message_id) AS n_messages
FROM scale_edits LEFT JOIN in_force USING (edit_id) GROUP BY ALL"""


def sink_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and surplus rows in the two destination tables, by route and day."""
    return audits.reconcile_with_feed(
        read_table(spark, data_dir, "grade_messages"), read_routed(spark, data_dir)
    )


ROW_RECONCILIATION_SQL = f"""{WITH_MESSAGES}, {STORED_ROWS},
due AS (SELECT route, message_id, publish_time::DATE AS publish_day, count(*) AS n FROM routed GROUP BY ALL),
held AS (SELECT route, message_id, count(*) AS n FROM stored_rows GROUP BY ALL),
compared AS (
    SELECT route, publish_day, coalesce(due.n, 0) AS owed, coalesce(held.n, 0) AS found
    FROM due FULL JOIN held USING (route, message_id))
SELECT route, publish_day, sum(owed)::BIGINT AS n_due, sum(found)::BIGINT AS n_stored,
    sum(greatest(owed - found, 0))::BIGINT AS n_lost, sum(greatest(found - owed, 0))::BIGINT AS n_surplus
FROM compared GROUP BY ALL"""


def sink_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the labels in both destinations back to marks, flagging null labels, unknown labels and misrouted rows."""
    tables = {name: read_table(spark, data_dir, name) for name in (LOW, HIGH)}
    return audits.audit_stored_labels(tables, read_table(spark, data_dir, "mark_scale"))


STORED_LABEL_AUDIT_SQL = f"""
WITH {STORED_LABELS},
counts AS (SELECT route, mark AS stored_label, count(*) AS n_rows FROM stored_labels GROUP BY ALL),
meanings AS (SELECT satisfaction, min(mark) AS mark FROM mark_scale GROUP BY ALL)
SELECT counts.*, mark AS scale_mark,
    CASE WHEN stored_label IS NULL THEN 'null_label' WHEN mark IS NULL THEN 'unknown_label'
        WHEN route = {ROUTE_OF_MARK} THEN 'ok' ELSE 'misrouted' END AS verdict
FROM counts LEFT JOIN meanings ON stored_label = satisfaction"""


def outlet_satisfaction_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grade count, low-grade count and mean mark per outlet and week, across the feed and paper cards."""
    return satisfaction.weekly_satisfaction(
        *read_tables(spark, data_dir, "grade_messages", "stored_marks")
    )


WEEKLY_SATISFACTION_SQL = f"""{WITH_MESSAGES},
dated AS (
    SELECT outlet_id, mark, publish_time::DATE AS graded_on FROM grades
    UNION ALL SELECT outlet_id, mark, graded_on FROM (SELECT DISTINCT * FROM stored_marks))
SELECT outlet_id, date_trunc('week', graded_on)::DATE AS week_start, count(*) AS n_grades,
    count(*) FILTER (mark <= 3) AS n_low, avg(mark) AS mean_mark
FROM dated WHERE mark BETWEEN 1 AND 5 AND graded_on IS NOT NULL GROUP BY ALL"""


def worst_outlets_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five outlets per district with the highest low-grade share, among those with at least 20 grades."""
    return satisfaction.worst_outlets(
        *read_tables(spark, data_dir, "grade_messages", "outlets")
    )


WORST_OUTLETS_SQL = f"""{WITH_MESSAGES},
shares AS (
    SELECT outlet_id, count(*) AS n_grades, count(*) FILTER (mark <= 3) / count(*) AS low_share
    FROM grades GROUP BY outlet_id HAVING count(*) >= 20)
SELECT district, row_number() OVER (PARTITION BY district ORDER BY low_share DESC, outlet_id)::INT AS place,
    outlet_id, outlet_name, n_grades, low_share
FROM shares JOIN outlets USING (outlet_id) WHERE district IS NOT NULL QUALIFY place <= 5"""


def low_branch_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest low grade for each respondent with contact details, for follow-up."""
    messages_df, respondents_df = read_tables(
        spark, data_dir, "grade_messages", "respondents"
    )
    return satisfaction.follow_up_list(
        messages_df, read_table(spark, data_dir, "mark_scale"), respondents_df
    )


FOLLOW_UP_LIST_SQL = f"""{WITH_MESSAGES}
SELECT respondent_id, contact, count(*) OVER (PARTITION BY respondent_id) AS n_low, message_id, satisfaction
FROM grades JOIN respondents USING (respondent_id) LEFT JOIN mark_scale USING (mark)
WHERE route = 'low_mark' AND contact <> ''
QUALIFY row_number() OVER (PARTITION BY respondent_id ORDER BY publish_time DESC, message_id DESC) = 1"""
