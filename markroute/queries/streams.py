"""Streaming queries that decode, enrich and route messages. Each runs until the whole feed is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from markroute.operators.routing import branch, get_rule_routes
from markroute.plans.grades import DISTINCT_SCHEMA, HIGH, INVALID, LOW, UNMATCHED
from markroute.queries.dataset import (
    Sandbox,
    run_stream_to_completion,
    read_table,
    stream_table,
    table_path,
)
from markroute.queries.shared_sql import (
    STORED_LABELS,
    WINNING_RULES,
    WITH_MESSAGES,
    WORD_OF_MARK,
)
from markroute.sinks.destinations import Destination
from markroute.sources.inline import create_empty_df
from markroute.storage import new_scratch_path
from markroute.streaming.decoding import (
    DECODED_ROUTE,
    read_decoded,
    start_label_decoding,
    start_word_decoding,
)
from markroute.streaming.routing import (
    route_messages_by,
    stale_first_conditions,
    start_distinct_routing,
    start_routing,
    start_rule_routing,
)
from markroute.streaming.segments import SEGMENTED_SCHEMA, start_segmenting


def stream_decode_inline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid message's mark to a word using the inline lookup, and log the word."""
    feed_df = stream_table(spark, data_dir, "grade_messages")
    scratch_dir = new_scratch_path(spark, "words")
    start_word_decoding(
        feed_df, f"{scratch_dir}/checkpoint", output=f"{scratch_dir}/rows"
    ).awaitTermination()
    return branch(read_decoded(spark, f"{scratch_dir}/rows"), DECODED_ROUTE).select(
        "message_id", "word", "line"
    )


DECODED_WORDS_SQL = f"""{WITH_MESSAGES}
SELECT message_id, {WORD_OF_MARK} AS word, 'This is the output: ' || coalesce(word, 'null') AS line
FROM parsed WHERE mark IS NOT NULL"""


def stream_decode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each valid message's mark with its label from the scale table, and log the label."""
    feed_df = stream_table(spark, data_dir, "grade_messages")
    scratch_dir = new_scratch_path(spark, "labels")
    scale_path = table_path(data_dir, "mark_scale")
    start_label_decoding(
        feed_df, scale_path, f"{scratch_dir}/checkpoint", output=f"{scratch_dir}/rows"
    ).awaitTermination()
    return branch(read_decoded(spark, f"{scratch_dir}/rows"), DECODED_ROUTE).select(
        "message_id", "satisfaction", "line"
    )


DECODED_LABELS_SQL = f"""{WITH_MESSAGES}
SELECT message_id, satisfaction, 'This is the output: ' || coalesce(satisfaction, 'null') AS line
FROM labelled WHERE mark IS NOT NULL"""


def stream_route_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: parse, label, route and log the feed, and append the labels to copies of both destinations."""
    feed_df = stream_table(spark, data_dir, "grade_messages")
    scale_df = read_table(spark, data_dir, "mark_scale")
    with Sandbox(spark) as sandbox:
        tables = {
            name: sandbox.table_of(read_table(spark, data_dir, name))
            for name in (LOW, HIGH)
        }
        dead_letter = Destination(
            sandbox.empty_table("message_id bigint, payload string"),
            ["message_id", "payload"],
        )
        start_routing(
            feed_df, scale_df, {**tables, INVALID: dead_letter}, sandbox.checkpoint
        ).awaitTermination()
        return sandbox.read_branches(tables)


APPENDED_LABELS_SQL = f"""{WITH_MESSAGES}, {STORED_LABELS}
SELECT * FROM stored_labels UNION ALL SELECT route, satisfaction FROM routed"""


def stream_route_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every delivery, writing unmatched marks and invalid payloads to separate dead-letter tables."""
    feed_df = stream_table(spark, data_dir, "grade_messages")
    scale_df = read_table(spark, data_dir, "mark_scale")
    with Sandbox(spark) as sandbox:
        schema = "message_id bigint, payload string, mark int, satisfaction string"
        tables = sandbox.empty_tables([LOW, HIGH, UNMATCHED, INVALID], schema)
        columns = ["message_id", "payload", "mark", "satisfaction"]
        destinations = {
            name: Destination(table, columns) for name, table in tables.items()
        }
        start_routing(
            feed_df, scale_df, destinations, sandbox.checkpoint, log=False
        ).awaitTermination()
        return sandbox.read_branches(tables)


DELIVERIES_BY_ROUTE_SQL = f"{WITH_MESSAGES} SELECT route, message_id, payload, mark, satisfaction FROM labelled"


def stream_dedup_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route and deduplicate the feed, storing each message once regardless of how often or late it is redelivered."""
    feed_df = stream_table(spark, data_dir, "grade_messages")
    scale_df = read_table(spark, data_dir, "mark_scale")
    with Sandbox(spark) as sandbox:
        tables = sandbox.empty_tables(
            [LOW, HIGH], DISTINCT_SCHEMA, partitioned_by="publish_day"
        )
        dead_letter = sandbox.empty_table(
            "message_id bigint, publish_time timestamp_ntz, payload string"
        )
        payloads_df, (low, high) = (
            feed_df.select("message_id", "publish_time", "payload"),
            tables.values(),
        )
        start_distinct_routing(
            payloads_df,
            scale_df,
            low,
            high,
            sandbox.checkpoint,
            invalid_table=dead_letter,
        ).awaitTermination()
        return sandbox.read_branches(tables).select(
            "message_id", "route", "satisfaction"
        )


DISTINCT_ROUTED_MESSAGES_SQL = (
    f"{WITH_MESSAGES} SELECT DISTINCT message_id, route, satisfaction FROM routed"
)


def stream_fan_out_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the labelled feed to one table per route in the live rules, so new branches need no code change."""
    feed_df = stream_table(spark, data_dir, "grade_messages")
    scale_df = read_table(spark, data_dir, "mark_scale")
    rules_df = read_table(spark, data_dir, "route_rules")
    schema = "message_id bigint, satisfaction string"
    routes = get_rule_routes(rules_df, "live")
    if not routes:
        return create_empty_df(spark, StructType.fromDDL(f"route string, {schema}"))
    with Sandbox(spark) as sandbox:
        tables = sandbox.empty_tables(routes, schema)
        destinations = {
            name: Destination(table, ["message_id", "satisfaction"])
            for name, table in tables.items()
        }
        start_rule_routing(
            feed_df, scale_df, rules_df, destinations, sandbox.checkpoint
        ).awaitTermination()
        return sandbox.read_branches(tables)


DELIVERIES_BY_LIVE_RULE_SQL = f"""{WITH_MESSAGES}, {WINNING_RULES}
SELECT r.route, message_id, satisfaction FROM labelled JOIN winning_rules r USING (mark) WHERE rule_set = 'live'"""


def route_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages published more than 24 hours after grading to ``stale``, and the rest by mark."""
    routed_df = route_messages_by(
        stream_table(spark, data_dir, "grade_messages"), stale_first_conditions()
    )
    return run_stream_to_completion(routed_df.select("message_id", "mark", "route"))


STALE_FIRST_ROUTES_SQL = f"""{WITH_MESSAGES}
SELECT message_id, mark,
    CASE WHEN publish_time > graded_at + INTERVAL 24 HOURS THEN 'stale' WHEN mark IS NULL THEN 'unmatched'
        ELSE route END AS route
FROM deliveries"""


def lookup_replace_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each delivery's respondent ID with its segment, using a lookup that need not fit on one machine."""
    feed_df = stream_table(spark, data_dir, "grade_messages")
    respondents_df = read_table(spark, data_dir, "respondents")
    with Sandbox(spark) as sandbox:
        table = sandbox.empty_table(SEGMENTED_SCHEMA)
        start_segmenting(
            feed_df, respondents_df, table, sandbox.checkpoint
        ).awaitTermination()
        return sandbox.read(table)


SENDER_SEGMENTS_SQL = """
SELECT message_id, segment, r.respondent_id IS NOT NULL AS is_match
FROM grade_messages m LEFT JOIN respondents r ON m.respondent_id = r.respondent_id"""
