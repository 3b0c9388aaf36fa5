"""Merge-on-read upserts into plain Parquet.

Parquet has no MERGE, and rewriting the whole table on every load would be too expensive. Instead, each load
writes only its changed rows to a new delta folder, and readers take the latest row per key. A folder becomes
visible only once a manifest lists it, so an interrupted load has no effect and can safely be retried.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from markroute.operators.joins import (
    fits_broadcast,
    join_many_to_one,
    estimate_size_bytes,
)
from markroute.operators.ranking import latest_per_key
from markroute.sinks.days import SMALL_PAGE_OPTIONS, PruningScope, build_clustering_key
from markroute.sources.inline import create_empty_df
from markroute.storage import exists, list_names, read_text, write_text

# This many folders of one tier are compacted into one of the next tier, to limit how many a reader opens.
_COMPACTION_THRESHOLD = 8
_FOLDER_NAME_PATTERN = re.compile(r"loads=(\d+)-(\d+)-tier(\d+)-\w+")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _DeltaFolder(NamedTuple):
    """A folder holding the changes of loads ``first`` through ``last``, compacted ``tier`` times."""

    first: int
    last: int
    tier: int
    name: str

    @classmethod
    def named(cls, name: str) -> _DeltaFolder:
        return cls(*map(int, _FOLDER_NAME_PATTERN.fullmatch(name).groups()), name)


class _Manifest(NamedTuple):
    """The active folders, oldest first: the current snapshot, and the previous one for retrying the latest load."""

    number: int
    current: list[_DeltaFolder]
    previous: list[_DeltaFolder]

    @property
    def latest(self) -> int:
        return self.current[-1].last if self.current else -1

    def before(self, load: int | None) -> list[_DeltaFolder]:
        if load is None or load > self.latest:
            return self.current
        return [folder for folder in self.previous if folder.last < load]


class MergeTable:
    """A merge-on-read table stored at ``path``. Supports only one writer at a time.

    Rows with the same ``key`` are deduplicated by highest ``precedence``, with ties going to the latest load.
    Without a key, the table is append-only. ``day`` names a date column to partition by, which is then part of
    the key. Within a partition, rows are sorted by ``cell`` to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        precedence: Sequence[str] = (),
        day: str | None = None,
        cell: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.day = day
        self.cell = cell
        self._key = [*key, day] if key and day else list(key)
        self._precedence = precedence
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _load bigint, _removed boolean, _address bigint"
        )
        self._columns = self._stored_schema.names[:-3]
        self._known = _Manifest(-1, [], [])

    def reach(self, rows: DataFrame, *, onwards: bool = False) -> PruningScope:
        """Return the pruning scope for ``rows``; ``onwards`` adds their cells in all later days and the null day."""
        return PruningScope.of(rows, self.day, self.cell, onwards=onwards)

    def read(
        self,
        *,
        within: PruningScope | None = None,
        matching: DataFrame | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Return the current rows, or the snapshot preceding the load numbered ``before``.

        ``within`` prunes the scan, but the result may include extra neighbouring rows. ``matching`` filters
        the result with a semi join on all of its columns; its rows should be distinct.
        """
        folders = self._manifest().before(before)
        rows = self._scan(folders, within)
        if folders and matching is not None:
            rows = join_many_to_one(rows, matching, matching.columns, "left_semi")
        if len(folders) > 1 and self._key:
            rows = (
                self._overlay(folders)
                if within is None and matching is None
                else self._newest(rows)
            )
        return rows.filter("NOT _removed").select(self._columns)

    def merge(
        self, rows: DataFrame, load: int | None = None, *, removed: Column | None = None
    ) -> None:
        """Upsert ``rows`` (at most one per key), deleting the keys for which ``removed`` is true.

        ``load`` is the load number, and defaults to the next in sequence.
        """
        self._add(
            rows.withColumn("_removed", F.lit(False) if removed is None else removed),
            load,
        )

    def replace(self, old: DataFrame, new: DataFrame, load: int | None = None) -> None:
        """Replace the stored rows ``old`` with ``new``, writing only the difference."""

        def to_keyed_struct(rows: DataFrame, name: str) -> DataFrame:
            return rows.select(
                F.struct(*self._key).alias("_key"), F.struct(*self._columns).alias(name)
            )

        diff_df = (
            to_keyed_struct(old, "_old")
            .join(to_keyed_struct(new, "_new"), "_key", "full")
            .filter("NOT _old <=> _new")
        )
        changes_df = diff_df.selectExpr(
            "coalesce(_new, _old) AS _row", "_new IS NULL AS _removed"
        )
        self._add(changes_df.select("_row.*", "_removed"), load)

    def merged_in(self, load: int) -> DataFrame:
        """Return the rows upserted by ``load``, which must be the latest load number."""
        rows = self._scan(
            [folder for folder in self._manifest().current if folder.last == load]
        )
        return rows.filter(f"_load = {load} AND NOT _removed").select(self._columns)

    def compact(self) -> None:
        """Compact all loads into one folder, which can then be read without a join or a shuffle."""
        manifest = self._manifest()
        if len(manifest.current) > 1:
            self._commit(
                _Manifest(
                    manifest.number + 1,
                    [self._compact(manifest.current)],
                    manifest.previous,
                )
            )

    def superseded(self) -> list[str]:
        """List the folders that neither a new reader nor a retry of the latest load needs. They are not deleted."""
        manifest = self._manifest()
        all_folders = map(
            _DeltaFolder.named,
            filter(_FOLDER_NAME_PATTERN.fullmatch, list_names(self.spark, self.path)),
        )
        unreferenced = set(all_folders) - {*manifest.current, *manifest.previous}
        return sorted(
            f"{self.path}/{folder.name}"
            for folder in unreferenced
            if folder.last < manifest.latest
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:09d}.json"

    def _manifest(self) -> _Manifest:
        """Return the latest manifest. Versions are contiguous, so an exponential search avoids listing the folder."""

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._manifest_path(version))

        manifest, step = self._known, 1
        while not is_missing(manifest.number + step):
            step *= 2
        if step > 1:
            version = (
                bisect_left(
                    range(manifest.number + step),
                    True,
                    manifest.number + step // 2,
                    key=is_missing,
                )
                - 1
            )
            folder_names = json.loads(
                read_text(self.spark, self._manifest_path(version))
            )
            folders = {
                state: [_DeltaFolder.named(name) for name in names]
                for state, names in folder_names.items()
            }
            manifest = self._known = _Manifest(version, **folders)
        return manifest

    def _commit(self, manifest: _Manifest) -> None:
        folder_names = {
            state: [folder.name for folder in getattr(manifest, state)]
            for state in ("current", "previous")
        }
        write_text(
            self.spark, self._manifest_path(manifest.number), json.dumps(folder_names)
        )
        self._known = manifest

    def _newest(self, rows: DataFrame) -> DataFrame:
        return (
            latest_per_key(rows, self._key, [*self._precedence, "_load"])
            if self._key
            else rows
        )

    def _overlay(self, folders: list[_DeltaFolder]) -> DataFrame:
        """Return the latest row per key. Unchanged base rows skip the shuffle if the changed keys can be broadcast."""
        base_df = self._scan(folders[:1])
        changes_df = self._scan(folders[1:])
        changed_keys_df = changes_df.select(
            [F.col(name).alias(f"_changed_{name}") for name in self._key]
        )
        if not fits_broadcast(self.spark, estimate_size_bytes(changed_keys_df)):
            return self._newest(base_df.unionByName(changes_df))
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_changed_{name}")) for name in self._key
        ]
        if self._precedence:
            changes_df = changes_df.unionByName(
                base_df.join(F.broadcast(changed_keys_df), join_condition, "left_semi")
            )
        return base_df.join(
            F.broadcast(changed_keys_df), join_condition, "left_anti"
        ).unionByName(self._newest(changes_df))

    def _scan(
        self, folders: list[_DeltaFolder], within: PruningScope | None = None
    ) -> DataFrame:
        paths = [f"{self.path}/{folder.name}" for folder in folders]
        if within is not None:
            day_by_path = {
                path: day
                for folder in paths
                for path, day in self._partitions(folder)
                if within.covers(day)
            }
            paths = list(day_by_path)
        if not paths:
            return create_empty_df(self.spark, self._stored_schema)
        rows = (
            self.spark.read.schema(self._stored_schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .drop("loads")
        )
        return (
            rows
            if within is None
            else rows.filter(within.holds("_address", set(day_by_path.values())))
        )

    def _partitions(self, folder: str) -> list[tuple[str, str | None]]:
        name_parts = (name.partition("=") for name in list_names(self.spark, folder))
        days = (day for column, _, day in name_parts if column == self.day)
        return [
            (
                f"{folder}/{self.day}={day}",
                None if day == _NULL_PARTITION else unquote(day),
            )
            for day in days
        ]

    def _add(self, changes_df: DataFrame, load: int | None) -> None:
        manifest = self._manifest()
        load = manifest.latest + 1 if load is None else load
        if load < manifest.latest:
            raise ValueError(
                f"{self.path} already holds load {manifest.latest} and cannot go back to load {load}."
            )
        prior_folders = manifest.before(load)
        while (
            len(recent := prior_folders[-_COMPACTION_THRESHOLD:])
            == _COMPACTION_THRESHOLD
            and recent[0].tier == recent[-1].tier
        ):
            prior_folders = [
                *prior_folders[:-_COMPACTION_THRESHOLD],
                self._compact(recent),
            ]
        clustering_key = (
            F.lit(None)
            if self.cell is None
            else build_clustering_key(self.day, self.cell)
        )
        new_folder = self._write(
            changes_df.withColumns({"_load": F.lit(load), "_address": clustering_key}),
            load,
            load,
            0,
        )
        self._commit(
            _Manifest(manifest.number + 1, [*prior_folders, new_folder], prior_folders)
        )

    def _compact(self, folders: list[_DeltaFolder]) -> _DeltaFolder:
        rows = self._newest(self._scan(folders))
        # A tombstone is needed only while an older folder might still contain the deleted row.
        rows = rows.filter("NOT _removed") if folders[0].first == 0 else rows
        return self._write(
            rows, folders[0].first, folders[-1].last, folders[0].tier + 1
        )

    def _write(
        self, rows: DataFrame, first_load: int, last_load: int, tier: int
    ) -> _DeltaFolder:
        folder = _DeltaFolder.named(
            f"loads={first_load:09d}-{last_load:09d}-tier{tier}-{uuid.uuid4().hex[:12]}"
        )
        rows = rows.to(self._stored_schema)
        rows = rows.hint("rebalance", self.day) if self.day else rows
        if self.cell is None:
            writer = rows.write
        else:
            writer = rows.sortWithinPartitions(self.day, "_address").write.options(
                **SMALL_PAGE_OPTIONS
            )
        writer.parquet(f"{self.path}/{folder.name}", partitionBy=self.day)
        return folder
