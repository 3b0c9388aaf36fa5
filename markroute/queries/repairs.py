"""Repair jobs for the archive and destination tables, each run on sandbox copies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markroute.plans.grades import HIGH, LOW, publish_day
from markroute.plans.repairs import erase_accounts, rebuild_days, find_removed_accounts
from markroute.queries.dataset import Sandbox, read_routed, read_table
from markroute.queries.shared_sql import STORED_ROWS, WITH_MESSAGES
from markroute.streaming.archive import read_archive


def _copy_tables_to_sandbox(
    sandbox: Sandbox, data_dir: str
) -> tuple[str, dict[str, str]]:
    """Copy the archive and both destination tables into the sandbox, partitioned by day."""
    messages = read_table(sandbox.spark, data_dir, "grade_messages")
    archive_table = sandbox.table_of(messages.select("*", publish_day()), "publish_day")
    routed = read_routed(sandbox.spark, data_dir)
    return archive_table, {
        route: sandbox.table_of(rows, "publish_day") for route, rows in routed.items()
    }


def archive_replay_route(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 10),
    last_day: date = date(2025, 3, 16),
) -> DataFrame:
    """Replay the archive to rebuild the days mislabelled by a bad scale, and return both destination tables."""
    scale = read_table(spark, data_dir, "mark_scale")
    with Sandbox(spark) as sandbox:
        archive_table, tables = _copy_tables_to_sandbox(sandbox, data_dir)
        rebuild_days(
            read_archive(spark, archive_table),
            scale,
            tables[LOW],
            tables[HIGH],
            first_day,
            last_day,
        )
        return sandbox.read_branches(tables).select(
            "route", "message_id", "publish_day", "mark"
        )


REBUILT_DESTINATIONS_SQL = f"""{WITH_MESSAGES}, {STORED_ROWS}
SELECT * FROM stored_rows WHERE publish_day NOT BETWEEN '2025-03-10' AND '2025-03-16'
UNION ALL
SELECT route, message_id, publish_time::DATE AS publish_day, satisfaction FROM routed
WHERE publish_day BETWEEN '2025-03-10' AND '2025-03-16'"""


def respondent_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the messages of removed accounts, and return the remaining archive and destination rows."""
    removed_accounts = find_removed_accounts(
        read_table(spark, data_dir, "respondent_edits")
    )
    with Sandbox(spark) as sandbox:
        archive_table, tables = _copy_tables_to_sandbox(sandbox, data_dir)
        erase_accounts(removed_accounts, archive_table, list(tables.values()))
        archived = sandbox.read(archive_table).withColumn("store", F.lit("archive"))
        routed = sandbox.read_branches(tables).withColumnRenamed("route", "store")
    remaining = archived.unionByName(routed, allowMissingColumns=True)
    return remaining.select(
        "store", "message_id", "publish_day", "respondent_id", "payload", "mark"
    )


ROWS_LEFT_AFTER_ERASURE_SQL = f"""
WITH {STORED_ROWS},
removed AS (
    SELECT respondent_id FROM respondent_edits
    QUALIFY row_number() OVER (PARTITION BY respondent_id ORDER BY edited_at DESC, edit_id DESC) = 1 AND is_removal),
erased AS (SELECT message_id FROM grade_messages SEMI JOIN removed USING (respondent_id))
SELECT 'archive' AS store, message_id, publish_time::DATE AS publish_day, respondent_id, payload, NULL::TEXT AS mark
FROM grade_messages ANTI JOIN removed USING (respondent_id)
UNION ALL
SELECT route, message_id, publish_day, NULL, NULL, mark FROM stored_rows ANTI JOIN erased USING (message_id)"""
