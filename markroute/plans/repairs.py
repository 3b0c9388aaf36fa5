"""Batch jobs that correct data in the archive and destination tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markroute.operators.joins import join_many_to_one, estimate_size_bytes
from markroute.operators.lookup import lookup_enrich
from markroute.operators.ranking import latest_per_key
from markroute.operators.routing import branch
from markroute.plans.grades import HIGH, LOW, Scale, extract_grades, load_scale
from markroute.plans.upkeep import EDIT_ORDER
from markroute.session import run_concurrently
from markroute.sinks.append import DestinationError, check_distinct_tables
from markroute.sinks.rewrite import (
    check_replaceable,
    replace_days,
    list_superseded_folders,
)
from markroute.sources.tables import table_scan
from markroute.storage import materialize


def rebuild_days(
    archive: DataFrame,
    scale: Scale,
    low_table: str,
    high_table: str,
    first_day: date,
    last_day: date,
) -> None:
    """Reprocess the archived deliveries in an inclusive date range and overwrite those days in the destinations.

    The destinations are catalog tables with ``message_id``, ``publish_day`` and the label in ``mark``. Only the
    requested days are read from the archive. The job is idempotent, so an interrupted run can be retried.
    """
    if last_day < first_day:
        raise ValueError(f"The range of days from {first_day} to {last_day} is empty.")
    labels = load_scale(archive.sparkSession, scale, skip_wide_marks=True)
    labelled = lookup_enrich(
        extract_grades(
            archive.filter(F.col("publish_day").between(first_day, last_day))
        ),
        labels,
        "mark",
    )
    routed = labelled.selectExpr(
        "route", "message_id", "publish_day", "satisfaction AS mark"
    )
    tables = {LOW: low_table, HIGH: high_table}
    check_distinct_tables(
        {
            name: check_replaceable(branch(routed, name), tables[name], by_day=True)
            for name in tables
        }
    )

    def rebuild_route(name: str) -> None:
        replace_days(branch(routed, name), tables[name], (first_day, last_day))

    run_concurrently(archive.sparkSession, rebuild_route, tables)


def find_removed_accounts(edits: DataFrame) -> DataFrame:
    """Return the ``respondent_id`` of each account whose latest edit is a removal."""
    latest_edits = latest_per_key(
        edits.select("respondent_id", *EDIT_ORDER, "is_removal"),
        ["respondent_id"],
        EDIT_ORDER,
    )
    return latest_edits.filter("is_removal").select("respondent_id")


def erase_accounts(
    accounts: DataFrame, archive_table: str, tables: Sequence[str]
) -> list[str]:
    """Delete the messages of each ``respondent_id`` from the archive and from ``tables``, matching on ``message_id``.

    All tables must be catalog tables. Each is rewritten to a new directory without the deleted rows. Only the archive
    maps messages to respondents, so it is rewritten last, which makes an interrupted run safe to retry. Returns the
    superseded directories. They still contain the rows, so erasure is only complete once their owner deletes them.
    """
    spark = accounts.sparkSession
    table_dfs = {table: table_scan(spark, table) for table in (*tables, archive_table)}
    check_distinct_tables(
        {
            table: check_replaceable(df, table, by_day=True)
            for table, df in table_dfs.items()
        }
    )
    if tables_without_id := [
        table for table, df in table_dfs.items() if "message_id" not in df.columns
    ]:
        raise DestinationError(
            f"{tables_without_id} cannot tell messages apart, having no message_id."
        )

    archived = table_dfs[archive_table].select("respondent_id", "message_id")
    to_erase = join_many_to_one(
        archived,
        accounts.select("respondent_id").distinct(),
        ["respondent_id"],
        "left_semi",
    )
    message_ids = materialize(
        to_erase.select("message_id").distinct(), "erased-messages"
    )
    if size := estimate_size_bytes(message_ids):

        def erase_messages(table: str) -> None:
            df = table_dfs[table]
            retained = join_many_to_one(
                df, message_ids, ["message_id"], "left_anti", size=size
            )
            replace_days(retained.select(df.columns), table)

        run_concurrently(spark, erase_messages, tables)
        erase_messages(archive_table)
    return [
        folder
        for table in table_dfs
        for folder in list_superseded_folders(spark, table)
    ]
