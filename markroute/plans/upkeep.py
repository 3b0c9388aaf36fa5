"""Batch maintenance jobs for the lookup and destination tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markroute.operators.chains import resolve_chains
from markroute.operators.joins import join_many_to_one
from markroute.operators.lookup import lookup_enrich, lookup_view
from markroute.operators.ranking import latest_per_key
from markroute.operators.slices import with_next_value
from markroute.plans.grades import HIGH, LOW, route_marks
from markroute.session import run_concurrently
from markroute.sinks.append import CatalogTable, check_distinct_tables
from markroute.sinks.merge import MergeTable
from markroute.sinks.rewrite import check_replaceable, is_revision_applied, replace_rows
from markroute.sources.tables import table_scan
from markroute.storage import exists, list_names, rename

# Edits are ordered by timestamp; edit_id is only a tiebreaker.
EDIT_ORDER = ("edited_at", "edit_id")


def apply_scale_edits(scale: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the latest edit for each mark to the scale. A null label deletes the mark."""
    versions = edits.unionByName(scale, allowMissingColumns=True)
    return (
        latest_per_key(versions, ["mark"], EDIT_ORDER)
        .select("mark", "satisfaction")
        .dropna(subset="satisfaction")
    )


def invert_scale(scale: DataFrame) -> DataFrame:
    """Build the reverse lookup from label to mark. A label shared by several marks maps to the smallest."""
    return scale.groupBy("satisfaction").agg(F.min("mark").alias("mark"))


def relabel_tables(
    tables: Sequence[str], scale: DataFrame, edits: DataFrame, *, revision: str
) -> None:
    """Update the labels in each catalog table's ``mark`` column to match the edited scale.

    ``scale`` is the scale before the edits. Labels of unedited or deleted marks, unknown labels and nulls
    are unchanged. Each table is replaced atomically. A new label may be another mark's old label, so a table
    must not be relabelled twice: a retry with the same ``revision`` skips the tables already updated.
    """
    latest_edits = latest_per_key(edits, ["mark"], EDIT_ORDER).selectExpr(
        "mark", "satisfaction AS new_label"
    )
    label_map = lookup_view(
        invert_scale(scale).join(latest_edits.dropna(), "mark").drop("mark"),
        "satisfaction",
    )

    updated = {}
    for table in tables:
        rows = lookup_enrich(table_scan(scale.sparkSession, table), label_map, "mark")
        updated[table] = rows.withColumn("mark", F.coalesce("new_label", "mark")).drop(
            "new_label"
        )
    check_distinct_tables(
        {table: check_replaceable(rows, table) for table, rows in updated.items()}
    )
    step_id = f"relabel_{revision}"
    run_concurrently(
        scale.sparkSession,
        lambda table: replace_rows(updated[table], table, revision=step_id),
        updated,
    )


def move_misrouted(
    low_table: str, high_table: str, scale: DataFrame, *, revision: str
) -> None:
    """Move the rows whose label belongs to the other branch into that branch's catalog table.

    The two tables cannot be updated atomically, so a row is added to its target table before it is deleted
    from its source, and is never missing from both. Each table is rewritten once.
    A retry with the same ``revision`` resumes an interrupted move without creating duplicates.
    """
    spark = scale.sparkSession
    routes = lookup_view(
        route_marks(invert_scale(scale)).selectExpr("satisfaction", "route AS _home"),
        "satisfaction",
    )

    def read_filtered(table: str, condition: Column) -> DataFrame:
        return (
            lookup_enrich(table_scan(spark, table), routes, "mark")
            .filter(condition)
            .drop("_home")
        )

    is_low, is_high = (F.col("_home").eqNullSafe(route) for route in (LOW, HIGH))
    high_rows = table_scan(spark, high_table)
    tables = {
        LOW: check_replaceable(high_rows, low_table),
        HIGH: check_replaceable(high_rows, high_table),
    }
    check_distinct_tables(tables)
    step_id = f"move_{revision}"
    if not is_revision_applied(spark, tables[LOW], step_id):
        _append_idempotently(
            read_filtered(low_table, is_high),
            tables[HIGH],
            f"{tables[LOW].location.rstrip('/')}.{step_id}",
        )
        new_low_rows = read_filtered(low_table, ~is_high).unionByName(
            read_filtered(high_table, is_low)
        )
        replace_rows(new_low_rows, low_table, revision=step_id)
    replace_rows(read_filtered(high_table, ~is_low), high_table, revision=step_id)


def _append_idempotently(
    rows: DataFrame, table: CatalogTable, staging_path: str
) -> None:
    """Stage the rows unless a previous attempt did, then move any remaining staged files into the table."""
    spark = rows.sparkSession
    if not exists(spark, staging_path):
        temp_path = f"{staging_path}.{uuid.uuid4().hex[:12]}"
        rows.hint("rebalance").write.save(temp_path, format=table.format)
        rename(spark, temp_path, staging_path)
    for file_name in list_names(spark, staging_path):
        if file_name.startswith("part-"):
            rename(
                spark, f"{staging_path}/{file_name}", f"{table.location}/{file_name}"
            )


class SegmentLookup:
    """A persisted respondent-to-segment lookup, upserted from edits that may be late or duplicated.

    The cost of a load is proportional to its edits. Each row stores its edit timestamp and deletes are kept as
    tombstones, so an older edit can neither overwrite a newer one nor restore a deleted respondent.
    """

    _SCHEMA = "respondent_id bigint, segment string, edited_at timestamp_ntz, edit_id bigint, is_removal boolean"

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeTable(
            spark, path, self._SCHEMA, key=["respondent_id"], precedence=EDIT_ORDER
        )

    def start_from(self, respondents: DataFrame) -> None:
        """Load the initial respondent snapshot. Any edit takes precedence over these rows."""
        self.table.merge(
            respondents.selectExpr(
                "respondent_id",
                "segment",
                "NULL AS edited_at",
                "NULL AS edit_id",
                "false AS is_removal",
            )
        )

    def merge_edits(self, edits: DataFrame) -> None:
        self.table.merge(latest_per_key(edits, ["respondent_id"], EDIT_ORDER))

    def read(self) -> DataFrame:
        """Return the non-deleted respondents, with ``segment`` and ``last_edit_id``."""
        active = self.table.read().filter("NOT is_removal")
        return active.select(
            "respondent_id", "segment", F.col("edit_id").alias("last_edit_id")
        )


def build_segment_versions(respondents: DataFrame, edits: DataFrame) -> DataFrame:
    """Return every version of each account: its snapshot row, with a null timestamp and edit id, and its edits."""
    segment = F.when(~F.col("is_removal"), F.col("segment")).alias("segment")
    edited_versions = edits.select("respondent_id", *EDIT_ORDER, "is_removal", segment)
    initial_versions = respondents.select(
        "respondent_id", "segment", F.lit(False).alias("is_removal")
    )
    return edited_versions.unionByName(initial_versions, allowMissingColumns=True)


def build_segment_history(respondents: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each account's ``segment``, for time range joins.

    Each interval is [``valid_from``, ``valid_to``), where null means unbounded. A delete closes an interval
    without opening a new one. If edits share a timestamp, only the one with the highest ``edit_id`` applies.
    """
    versions = latest_per_key(
        build_segment_versions(respondents, edits),
        ["respondent_id", "edited_at"],
        ["edit_id"],
    )
    intervals = with_next_value(
        versions, ["respondent_id"], "edited_at", "valid_to"
    ).filter("NOT is_removal")
    return intervals.selectExpr(
        "respondent_id", "edited_at AS valid_from", "valid_to", "segment", "edit_id"
    )


def resolve_account_merges(respondents: DataFrame) -> DataFrame:
    """Resolve each account's merge chain to its surviving account, so messages can be enriched in one step.

    ``outcome`` is ``resolved``, ``dangling`` if the chain ends at an unknown id, or ``loop``. Only resolved
    accounts have a ``final_id``, a chain length ``n_links``, and the surviving account's ``segment``.
    """
    survivors = respondents.filter("merged_into IS NULL").select(
        "respondent_id", "segment"
    )
    unmerged = survivors.selectExpr(
        "respondent_id",
        "'resolved' AS outcome",
        "respondent_id AS final_id",
        "0 AS n_links",
        "segment",
    )
    chain_ends = join_many_to_one(
        resolve_chains(respondents, "respondent_id", "merged_into"),
        survivors.selectExpr(
            "respondent_id AS end_id", "respondent_id AS final_id", "segment"
        ),
        ["end_id"],
    )
    is_resolved = F.col("final_id").isNotNull()
    outcome = (
        F.when(is_resolved, "resolved")
        .when(F.col("end_id").isNull(), "loop")
        .otherwise("dangling")
    )
    n_links = F.when(is_resolved, F.col("n_links")).cast("int")
    merged = chain_ends.select(
        "respondent_id",
        outcome.alias("outcome"),
        "final_id",
        n_links.alias("n_links"),
        "segment",
    )
    return unmerged.unionByName(merged)
