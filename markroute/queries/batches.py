"""Batch jobs that decode, route and store grades."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markroute.operators.routing import union_branches
from markroute.plans.audits import count_stored_labels
from markroute.plans.decoding import decode_marks
from markroute.plans.grades import HIGH, INVALID, LOW, UNMATCHED, load_scale
from markroute.plans.routing import (
    MERGED_SCHEMA,
    REPLAYED_SCHEMA,
    backfill,
    merge_time_range,
    replay_dead_letters,
    route_messages,
)
from markroute.plans.upkeep import move_misrouted, relabel_tables
from markroute.queries.dataset import Sandbox, read_table, read_tables
from markroute.queries.shared_sql import (
    ROUTE_OF_MARK,
    ROUTED_LOG_LINE,
    STORED_LABELS,
    WITH_CARDS,
    WITH_MESSAGES,
    WORD_OF_MARK,
    parse_int_sql,
)

TimeRange = tuple[datetime | None, datetime | None]

# Log sampling rate per branch, for when logging every message is too expensive.
LOG_RATES = {LOW: 0.1, HIGH: 0.01}

# Two scheduled runs that overlap by three days, followed by a run over the full time range.
OVERLAPPING_RUNS = (
    (None, datetime(2025, 3, 17)),
    (datetime(2025, 3, 14), None),
    (None, None),
)


def batch_decode_inline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each card's mark to a word using the inline lookup, and log the word."""
    return decode_marks(
        spark, read_table(spark, data_dir, "stored_marks").select("response_id", "mark")
    )


DECODED_CARDS_SQL = f"""
SELECT response_id, {WORD_OF_MARK} AS word, 'This is the output: ' || coalesce(word, 'null') AS line
FROM stored_marks"""


def batch_route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, label, route and log stored messages as a dry run, without writing to the destination tables."""
    routed = route_messages(
        *read_tables(spark, data_dir, "grade_messages", "mark_scale")
    )
    return routed.select("message_id", "mark", "route", "satisfaction", "line")


ROUTED_MESSAGES_SQL = f"""{WITH_MESSAGES}
SELECT message_id, mark, route, satisfaction, {ROUTED_LOG_LINE} AS line FROM routed"""


def sampled_route_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every message and log a deterministic sample of each branch; ``line`` is null for unsampled rows."""
    messages, scale = read_tables(spark, data_dir, "grade_messages", "mark_scale")
    labels = load_scale(spark, scale, skip_wide_marks=True)
    return route_messages(messages, labels, log_rates=LOG_RATES).select(
        "message_id", "route", "line"
    )


def batch_route_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the paper cards into copies of both destination tables, and count rows per label before and after."""
    with Sandbox(spark) as sandbox:
        existing_rows = {
            route: read_table(spark, data_dir, route) for route in (LOW, HIGH)
        }
        tables = {
            route: sandbox.table_of(rows) for route, rows in existing_rows.items()
        }
        backfill(
            *read_tables(spark, data_dir, "stored_marks", "mark_scale"),
            tables[LOW],
            tables[HIGH],
        )
        after = sandbox.read_branches(tables).withColumn("is_after", F.lit(True))
    before = union_branches(existing_rows).withColumn("is_after", F.lit(False))
    return (
        before.unionByName(after)
        .groupBy("route", "mark")
        .agg(
            F.count_if(~F.col("is_after")).alias("n_before"),
            F.count_if("is_after").alias("n_after"),
        )
    )


BACKFILLED_LABEL_COUNTS_SQL = f"""{WITH_CARDS}, {STORED_LABELS}
SELECT route, mark, count(*) FILTER (was_stored) AS n_before, count(*) AS n_after
FROM (SELECT *, true AS was_stored FROM stored_labels UNION ALL SELECT route, satisfaction, false FROM routed)
GROUP BY ALL"""


def incremental_route_merge(
    spark: SparkSession, data_dir: str, runs: Sequence[TimeRange] = OVERLAPPING_RUNS
) -> DataFrame:
    """Load two tables incrementally over overlapping time ranges. Only the first run to read a message inserts it."""
    messages, scale = read_tables(spark, data_dir, "grade_messages", "mark_scale")
    with Sandbox(spark) as sandbox:
        tables = sandbox.empty_tables(
            [LOW, HIGH], MERGED_SCHEMA, partitioned_by="publish_day"
        )
        for run_number, (start, end) in enumerate(runs, 1):
            merge_time_range(
                messages,
                scale,
                tables[LOW],
                tables[HIGH],
                run_number=run_number,
                start=start,
                end=end,
            )
        return sandbox.read_branches(tables).select(
            "message_id", "route", "satisfaction", "run_number"
        )


MESSAGES_BY_FIRST_RUN_SQL = f"""{WITH_MESSAGES}
SELECT DISTINCT message_id, route, satisfaction, if(publish_time < TIMESTAMP '2025-03-17', 1, 2) AS run_number
FROM routed"""


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay invalid payloads after stripping whitespace, quotes and all-zero decimals, and store the results."""
    with Sandbox(spark) as sandbox:
        tables = sandbox.empty_tables([LOW, HIGH, UNMATCHED, INVALID], REPLAYED_SCHEMA)
        replay_dead_letters(
            *read_tables(spark, data_dir, "grade_messages", "mark_scale"), tables
        )
        return sandbox.read_branches(tables).select(
            "message_id", "payload", "mark", "route", "satisfaction"
        )


REPAIRED_MESSAGES_SQL = rf"""{WITH_MESSAGES},
unpadded AS (
    SELECT message_id, payload, trim(payload, ' ' || chr(9) || chr(10) || chr(13)) AS body
    FROM messages WHERE mark IS NULL),
unquoted AS (SELECT * REPLACE (if(body LIKE '"%"', body[2:-2], body) AS body) FROM unpadded),
whole AS (SELECT * REPLACE (regexp_replace(body, '\.0+$', '') AS body) FROM unquoted),
repaired AS (SELECT message_id, payload, {parse_int_sql("body")} AS mark FROM whole)
SELECT repaired.*, {ROUTE_OF_MARK} AS route, satisfaction FROM repaired LEFT JOIN mark_scale USING (mark)"""


def sink_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel copies of both destination tables to match the edited scale, and count rows per label."""
    with Sandbox(spark) as sandbox:
        tables = {
            route: sandbox.table_of(read_table(spark, data_dir, route))
            for route in (LOW, HIGH)
        }
        scale, edits = read_tables(spark, data_dir, "mark_scale", "scale_edits")
        relabel_tables(list(tables.values()), scale, edits, revision="reworded")
        return count_stored_labels(
            {route: sandbox.read(table) for route, table in tables.items()}
        )


RESTATED_LABEL_COUNTS_SQL = f"""
WITH {STORED_LABELS},
meanings AS (SELECT satisfaction AS old_label, min(mark) AS scale_mark FROM mark_scale GROUP BY ALL),
rewordings AS (
    SELECT mark AS scale_mark, satisfaction AS new_label FROM scale_edits
    QUALIFY row_number() OVER (PARTITION BY mark ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT route, coalesce(new_label, s.mark) AS mark, count(*) AS n_rows
FROM stored_labels s LEFT JOIN meanings ON s.mark = old_label LEFT JOIN rewordings USING (scale_mark)
GROUP BY 1, 2"""


def sink_move_misrouted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move misrouted rows between copies of the destination tables, and count rows per label."""
    with Sandbox(spark) as sandbox:
        tables = {
            route: sandbox.table_of(read_table(spark, data_dir, route))
            for route in (LOW, HIGH)
        }
        move_misrouted(
            tables[LOW],
            tables[HIGH],
            read_table(spark, data_dir, "mark_scale"),
            revision="moved",
        )
        return count_stored_labels(
            {route: sandbox.read(table) for route, table in tables.items()}
        )


MOVED_LABEL_COUNTS_SQL = f"""
WITH {STORED_LABELS},
meanings AS (SELECT satisfaction, min(mark) AS mark FROM mark_scale GROUP BY ALL),
homes AS (SELECT satisfaction, {ROUTE_OF_MARK} AS home FROM meanings WHERE mark BETWEEN 1 AND 5)
SELECT coalesce(home, route) AS route, mark, count(*) AS n_rows
FROM stored_labels LEFT JOIN homes ON mark = satisfaction GROUP BY 1, 2"""
