"""Date partitioning, partition pruning and data skipping to limit how much of a table a load reads.

Tables are partitioned by day. Within a partition, rows are sorted by a cell number (a hash or time bucket) and
written in small Parquet pages, so the page index lets a scan skip pages outside the requested cell ranges.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "100"}
# Larger loads touch most pages anyway, so they scan their day partitions in full.
MAX_LOCATED_ROWS = 20_000

_MAX_LISTED_DAYS = 2000
# More ranges would skip more pages, but the cost of compiling the filter soon outweighs the savings.
_MAX_FILTER_RANGES = 96
_CELLS_PER_DAY = 2**24

Day = str | None


def to_partition_day(timestamp: Column) -> Column:
    """Return the partition date for a sender-supplied timestamp.

    Dates are clamped to the years 2000-2099 so that faulty clocks cannot create a separate partition for
    every row. The mapping is monotonic: a later timestamp never gets an earlier date.
    """
    return F.least(
        F.greatest(timestamp.cast("date"), F.expr("DATE '2000-01-01'")),
        F.expr("DATE '2099-12-31'"),
    )


def key_to_cell(*columns: str) -> Column:
    """Hash integer key columns to a cell, clustering rows with the same key within a day partition."""
    return F.pmod(
        F.xxhash64(*(F.col(name).cast("bigint") for name in columns)),
        F.lit(_CELLS_PER_DAY),
    )


def time_to_cell(column: str) -> Column:
    """Return seconds since midnight as the cell, ordering rows by time within a day partition."""
    return 3600 * F.hour(column) + 60 * F.minute(column) + F.second(column)


def build_clustering_key(day_column: str, cell: Column) -> Column:
    """Encode day and cell as one integer, since predicates on the partition column are not pushed down to Parquet."""
    return (
        F.crc32(F.coalesce(F.col(day_column).cast("string"), F.lit("")))
        * _CELLS_PER_DAY
        + cell
    )


@dataclass(frozen=True)
class PruningScope:
    """The partitions (``days``) and ``cells`` affected by a load. Either is None if there are too many to collect."""

    days: frozenset[Day] | None
    cells: frozenset[tuple[Day, int]] | None
    onwards: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        day_column: str,
        cell: Column | None,
        *,
        onwards: bool = False,
    ) -> PruningScope:
        if cell is not None:
            day_cells = df.select(F.col(day_column).cast("string"), cell).take(
                MAX_LOCATED_ROWS + 1
            )
            if len(day_cells) <= MAX_LOCATED_ROWS:
                return cls(
                    frozenset(day for day, _ in day_cells),
                    frozenset(map(tuple, day_cells)),
                    onwards,
                )
        days = collect_distinct_days(df.select(day_column))
        return cls(None if days is None else frozenset(days), None, onwards)

    def covers(self, day: Day) -> bool:
        return self.days is None or any(
            self._leads_to(load_day, day) for load_day in self.days
        )

    def holds(self, clustering_column: str, stored_days: set[Day]) -> Column:
        """Build a predicate for Parquet page skipping that matches at least all rows in scope."""
        if self.cells is None:
            return F.lit(True)
        offsets = {
            load_day: [
                zlib.crc32((day or "").encode()) * _CELLS_PER_DAY
                for day in stored_days
                if self._leads_to(load_day, day)
            ]
            for load_day in self.days
        }
        return build_range_filter(
            clustering_column,
            (
                offset + cell
                for load_day, cell in self.cells
                for offset in offsets[load_day]
            ),
        )

    def _leads_to(self, load_day: Day, day: Day) -> bool:
        if load_day == day or not self.onwards or load_day is None:
            return load_day == day
        return day is None or _day_sort_key(day) > _day_sort_key(load_day)


def build_range_filter(column: str, values: Iterable[int]) -> Column:
    """Build a predicate covering all ``values`` with a bounded number of ranges, split at the largest gaps."""
    sorted_values = sorted(set(values))
    if not sorted_values:
        return F.lit(False)
    gaps = sorted(
        heapq.nlargest(
            _MAX_FILTER_RANGES - 1,
            pairwise(sorted_values),
            key=lambda gap: gap[1] - gap[0],
        )
    )
    bounds = [
        sorted_values[0],
        *(bound for gap in gaps for bound in gap),
        sorted_values[-1],
    ]
    ranges = (
        f"{column} >= {low}L AND {column} <= {high}L"
        for low, high in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return F.expr(" OR ".join(ranges))


def collect_distinct_days(days_df: DataFrame) -> list[Day] | None:
    """Collect a single date column's distinct values as strings, or return None if there are too many to prune by."""
    rows = (
        days_df.toDF("day")
        .distinct()
        .select(F.col("day").cast("string"))
        .take(_MAX_LISTED_DAYS + 1)
    )
    return [row[0] for row in rows] if len(rows) <= _MAX_LISTED_DAYS else None


def _day_sort_key(day: str) -> tuple[int, ...]:
    """Return a numeric sort key. String order fails for years before 0 or after 9999, which faulty clocks can emit."""
    return tuple(map(int, day.rsplit("-", 2)))
