"""Overwrite a catalog table, or some of its daily partitions, without exposing partially written data.

New rows are written to a sibling folder, and the catalog location is then swapped to it. Until the swap, readers
see the previous rows, whose files are retained afterwards. Concurrent writes to the table are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markroute.sinks.append import CatalogTable, DestinationError, open_table
from markroute.sources.tables import table_scan
from markroute.storage import (
    exists,
    list_names,
    make_folder,
    qualify_path,
    read_text,
    write_text,
)

DAY_COLUMN = "publish_day"

_REVISION_PATH_PATTERN = re.compile(r"(?P<origin>.*?)(\.rev-[\w-]+)?/?")


def check_replaceable(
    rows: DataFrame, table: str, *, by_day: bool = False
) -> CatalogTable:
    """Raise ``DestinationError`` unless ``rows`` can overwrite the table. ``by_day`` allows daily partitions."""
    target = open_table(rows.sparkSession, table, rows.schema)
    allowed_layouts = [(), (DAY_COLUMN,)] if by_day else [()]
    is_supported = (
        isinstance(target, CatalogTable)
        and target.partitioned_by in allowed_layouts
        and not target.is_bucketed
    )
    if not is_supported or target.format not in ("parquet", "orc"):
        partitions = f"partitions other than {DAY_COLUMN}" if by_day else "partitions"
        raise DestinationError(
            f"{table} is not a Parquet or ORC table of the catalog without {partitions} or buckets."
        )
    return target


def is_revision_applied(
    spark: SparkSession, table: CatalogTable, revision: str
) -> bool:
    """Return whether the named revision has already been applied to the table."""
    if not re.fullmatch(r"\w+", revision, re.ASCII):
        raise ValueError(
            f"The revision {revision!r} may hold only letters, digits and underscores."
        )
    return revision in _read_applied_revisions(spark, table)


def replace_rows(rows: DataFrame, table: str, *, revision: str | None = None) -> None:
    """Switch a table without partitions to these rows at once. They may be derived from the table itself.

    A table that has been through the named ``revision`` is left alone.
    """
    target = check_replaceable(rows, table)
    if revision is None or not is_revision_applied(rows.sparkSession, target, revision):
        _swap_table_location(
            rows.sparkSession, target, _write_revision_folder(rows, target), revision
        )


def replace_days(
    rows: DataFrame, table: str, days: tuple[date, date] | None = None
) -> None:
    """Overwrite the rows whose ``publish_day`` is in the inclusive range ``days``, or all rows if it is omitted.

    A table partitioned by day is swapped one partition at a time, leaving days outside the range untouched.
    An unpartitioned table is rewritten in full.
    """
    spark = rows.sparkSession
    target = check_replaceable(rows, table, by_day=True)
    if not target.partitioned_by:
        in_range = (
            F.col(DAY_COLUMN).between(*days).eqNullSafe(True) if days else F.lit(True)
        )
        replace_rows(
            table_scan(spark, table).filter(~in_range).unionByName(rows), table
        )
        return
    location = _write_revision_folder(rows, target)
    if days:
        _swap_partition_locations(
            spark,
            target,
            location,
            lambda day: days[0].isoformat() <= day <= days[1].isoformat(),
        )
    else:
        _swap_partition_locations(spark, target, location, lambda day: True)
        _swap_table_location(spark, target, location)


def list_superseded_folders(spark: SparkSession, table: str) -> list[str]:
    """List the folders left by earlier overwrites that the table no longer references. They are not deleted."""
    catalog_table = CatalogTable.open(spark, table)
    parent, _, base_name = qualify_path(
        spark, _strip_revision_suffix(catalog_table.location)
    ).rpartition("/")
    input_folders = {
        unquote(file).rpartition("/")[0]
        for file in table_scan(spark, table).inputFiles()
    }
    active_paths = [
        qualify_path(spark, folder) + "/"
        for folder in (catalog_table.location, *input_folders)
    ]
    folders = (
        f"{parent}/{name}"
        for name in list_names(spark, parent)
        if _strip_revision_suffix(name) == base_name
    )
    return [
        folder
        for folder in folders
        if not any(path.startswith(f"{folder}/") for path in active_paths)
    ]


def _strip_revision_suffix(location: str) -> str:
    return _REVISION_PATH_PATTERN.fullmatch(location)["origin"]


def _read_applied_revisions(spark: SparkSession, table: CatalogTable) -> list[str]:
    path = f"{table.location}/_revisions"
    return read_text(spark, path).split() if exists(spark, path) else []


def _write_revision_folder(rows: DataFrame, table: CatalogTable) -> str:
    location = f"{_strip_revision_suffix(table.location)}.rev-{uuid.uuid4().hex[:12]}"
    rows.write.save(
        location, format=table.format, partitionBy=list(table.partitioned_by)
    )
    return location


def _swap_table_location(
    spark: SparkSession, table: CatalogTable, location: str, revision: str | None = None
) -> None:
    # The revision log is stored in the data folder, so it is swapped atomically with the rows.
    if revisions := [*_read_applied_revisions(spark, table), *filter(None, [revision])]:
        write_text(spark, f"{location}/_revisions", "\n".join(revisions))
    spark.sql(
        "ALTER TABLE IDENTIFIER(:table) SET LOCATION :location",
        {"table": table.name, "location": location},
    )
    spark.catalog.refreshTable(table.name)


def _swap_partition_locations(
    spark: SparkSession,
    table: CatalogTable,
    location: str,
    should_replace: Callable[[str], bool],
) -> None:
    """Point the selected partitions at their folders under ``location``.

    A partition with no new rows gets an empty folder, since dropping it could delete its files.
    """
    table.recover(spark)
    existing_partitions = {
        row[0]
        for row in spark.sql(
            "SHOW PARTITIONS IDENTIFIER(:table)", {"table": table.name}
        ).collect()
    }
    written_partitions = {
        name
        for name in list_names(spark, location)
        if name.startswith(f"{DAY_COLUMN}=")
    }
    for name in sorted(existing_partitions | written_partitions):
        if should_replace(day := unquote(name.partition("=")[2])):
            alter_clause = (
                f"PARTITION ({DAY_COLUMN} = '{day}') SET"
                if name in existing_partitions
                else f"ADD PARTITION ({DAY_COLUMN} = '{day}')"
            )
            sql_args = {
                "table": table.name,
                "location": make_folder(spark, f"{location}/{name}"),
            }
            spark.sql(
                f"ALTER TABLE IDENTIFIER(:table) {alter_clause} LOCATION :location",
                sql_args,
            )
    spark.catalog.refreshTable(table.name)
