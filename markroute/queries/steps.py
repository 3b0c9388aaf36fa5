"""Individual steps of a routing job, each run in isolation so that its output can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markroute.operators.columns import format_rows, parse_keys
from markroute.operators.lookup import (
    lookup_enrich,
    lookup_entries,
    lookup_replace,
    lookup_view,
)
from markroute.operators.routing import branch, route, route_by_rules, rule_view
from markroute.operators.taps import log_tap, route_log_tap
from markroute.plans.grades import (
    DECODED_LOG_TEMPLATE,
    HIGH,
    LABEL_ONLY_COLUMNS,
    LOW,
    ROUTE_LOG_TEMPLATES,
    UNMATCHED,
    grade_conditions,
    load_scale,
    build_word_lookup,
)
from markroute.queries.dataset import (
    Sandbox,
    run_stream_to_completion,
    read_table,
    read_tables,
    table_path,
)
from markroute.queries.shared_sql import (
    ROUTED_LOG_LINE,
    WINNING_RULES,
    WITH_CARDS,
    WITH_MESSAGES,
    WORD_OF_MARK,
    is_integer_sql,
)
from markroute.sinks.destinations import Destination
from markroute.sinks.fan_out import routed_append
from markroute.sources.feeds import message_stream
from markroute.sources.tables import table_scan


def scanned_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full paper cards table, using the schema stored in its files."""
    return table_scan(spark, table_path(data_dir, "stored_marks"))


SCANNED_CARDS_SQL = "SELECT * FROM stored_marks"


def streamed_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed as a stream and return the raw payload of every delivery."""
    return run_stream_to_completion(
        message_stream(spark, table_path(data_dir, "grade_messages")).select(
            "message_id", "payload"
        )
    )


STREAMED_PAYLOADS_SQL = "SELECT message_id, payload FROM grade_messages"


def parsed_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse each payload as a 32-bit integer mark, recording the reason for any failure."""
    return parse_keys(
        read_table(spark, data_dir, "grade_messages").select("message_id", "payload")
    )


PARSED_PAYLOADS_SQL = f"""{WITH_MESSAGES}
SELECT message_id, payload, mark,
    CASE WHEN payload IS NULL THEN 'null_payload' WHEN NOT {is_integer_sql("payload")} THEN 'not_integer'
        WHEN mark IS NULL THEN 'overflow' END AS problem
FROM parsed"""


def outlet_scale_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the manually maintained outlet scales to lookup entries, flagging invalid rows."""
    return lookup_entries(
        read_table(spark, data_dir, "outlet_scales"), "mark", "satisfaction"
    )


OUTLET_SCALE_ENTRIES_SQL = """
SELECT outlet_id, TRY_CAST(mark AS INTEGER) AS entry_key, satisfaction AS entry_value,
    CASE WHEN mark IS NULL THEN 'null_key' WHEN mark NOT BETWEEN -2147483648 AND 2147483647 THEN 'key_overflow'
        WHEN satisfaction IS NULL THEN 'null_label' END AS problem
FROM outlet_scales"""


def worded_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each card with the word for its mark, using the inline lookup."""
    cards_df = read_table(spark, data_dir, "stored_marks").select("response_id", "mark")
    return lookup_enrich(cards_df, build_word_lookup(), "mark")


WORDED_CARDS_SQL = f"SELECT response_id, mark, {WORD_OF_MARK} AS word FROM stored_marks"


def registered_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot and validate the respondents table as a lookup, and flag deliveries from registered senders."""
    messages_df, respondents_df = read_tables(
        spark, data_dir, "grade_messages", "respondents"
    )
    respondent_lookup = lookup_view(
        respondents_df.select("respondent_id", "home_outlet_id"), "respondent_id"
    )
    senders_df = messages_df.select("message_id", "respondent_id")
    return lookup_enrich(
        senders_df, respondent_lookup, "respondent_id", matched_as="is_registered"
    )


REGISTERED_SENDERS_SQL = """
SELECT message_id, m.respondent_id, home_outlet_id, r.respondent_id IS NOT NULL AS is_registered
FROM grade_messages m LEFT JOIN respondents r ON m.respondent_id = r.respondent_id"""


def cards_by_outlet_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each card's outlet ID with the outlet name, or null if the outlet is unknown."""
    cards_df, outlets_df = read_tables(spark, data_dir, "stored_marks", "outlets")
    return lookup_replace(
        cards_df,
        lookup_view(outlets_df.select("outlet_id", "outlet_name"), "outlet_id"),
        "outlet_id",
    )


CARDS_BY_OUTLET_NAME_SQL = """
SELECT response_id, mark, graded_on, outlet_name FROM stored_marks LEFT JOIN outlets USING (outlet_id)"""


def labelled_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each card with its label from the scale, keeping the mark for downstream routing."""
    cards_df, scale_df = read_tables(spark, data_dir, "stored_marks", "mark_scale")
    return lookup_enrich(
        cards_df.select("response_id", "mark"), load_scale(spark, scale_df), "mark"
    )


LABELLED_CARDS_SQL = (
    f"{WITH_CARDS} SELECT response_id, mark, satisfaction FROM labelled"
)


def logged_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each card's label and pass all rows through."""
    return log_tap(
        labelled_cards(spark, data_dir), DECODED_LOG_TEMPLATE, "satisfaction"
    )


LOGGED_CARDS_SQL = f"""{WITH_CARDS}
SELECT response_id, mark, satisfaction, 'This is the output: ' || coalesce(satisfaction, 'null') AS line
FROM labelled"""


def routed_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the labelled cards to the low or high branch, dropping out-of-range marks."""
    return route(labelled_cards(spark, data_dir), grade_conditions(F.col("mark")))


ROUTED_CARDS_SQL = (
    f"{WITH_CARDS} SELECT response_id, mark, satisfaction, route FROM routed"
)


def cards_logged_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each routed card using its branch's log template."""
    return route_log_tap(
        routed_cards(spark, data_dir), ROUTE_LOG_TEMPLATES, "satisfaction"
    )


CARDS_LOGGED_BY_BRANCH_SQL = f"""{WITH_CARDS}
SELECT response_id, mark, satisfaction, route, {ROUTED_LOG_LINE} AS line FROM routed"""


def high_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards routed to the high branch."""
    return branch(routed_cards(spark, data_dir), HIGH)


HIGH_CARDS_SQL = f"{WITH_CARDS} SELECT response_id, mark, satisfaction FROM routed WHERE route = 'high_mark'"


def cards_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the routed cards to the destination schema: a single ``mark`` column containing the label."""
    return format_rows(routed_cards(spark, data_dir), LABEL_ONLY_COLUMNS)


CARDS_AS_STORED_SQL = f"{WITH_CARDS} SELECT satisfaction AS mark FROM routed"


def cards_appended_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each branch of the cards to its own table in one pass, and read both tables back."""
    with Sandbox(spark) as sandbox:
        tables = sandbox.empty_tables([LOW, HIGH], "response_id bigint, mark string")
        columns = {"response_id": "response_id", **LABEL_ONLY_COLUMNS}
        routed_append(
            routed_cards(spark, data_dir),
            {name: Destination(tables[name], columns) for name in tables},
        )
        return sandbox.read_branches(tables)


CARDS_APPENDED_BY_BRANCH_SQL = (
    f"{WITH_CARDS} SELECT route, response_id, satisfaction AS mark FROM routed"
)


def cards_routed_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each card by the first live rule that matches its mark, defaulting to ``unmatched``."""
    cards_df, rules_df = read_tables(spark, data_dir, "stored_marks", "route_rules")
    return route_by_rules(
        cards_df.select("response_id", "mark"),
        rule_view(rules_df, "live"),
        unmatched=UNMATCHED,
    )


CARDS_ROUTED_BY_RULES_SQL = f"""
WITH {WINNING_RULES}
SELECT response_id, c.mark, coalesce(route, 'unmatched') AS route, rule_id
FROM stored_marks c LEFT JOIN winning_rules r ON c.mark = r.mark AND rule_set = 'live'"""
