"""Range-partition hot groups into ordered slices to mitigate skew in window functions.

A window processes each group in a single task. Salting would break the ordering, so a hot group is split at
sampled boundaries into roughly equal slices, regardless of how its rows are distributed over time. The window
then runs per slice, and results are carried across slice boundaries. Sampling only affects the boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from markroute.session import get_max_rows_per_group, get_shuffle_partitions
from markroute.storage import cached, materialize_with_metrics

SLICE_COL = "_slice"
LAST_SLICE_COL = "_last_slice"

_SAMPLES_PER_SLICE = 16
# These two cap the broadcast size of the slice boundaries. Larger inputs get larger slices rather than more slices.
_BOUNDARIES_PER_PARTITION = 8
_MAX_BOUNDARIES = 65_536
# Slice assignment searches every 4096th boundary, then every 256th and so on, for 16 comparisons per row per step.
_STRIDES = (4096, 256, 16, 1)


@dataclass(frozen=True)
class SlicePlan:
    """The slice boundaries for the hot groups of a DataFrame."""

    group: Sequence[str]
    order: Sequence[str]
    limits: DataFrame | None = None
    most_cuts_per_group: int = 0

    @property
    def splits_any(self) -> bool:
        return self.most_cuts_per_group > 0

    @property
    def window(self) -> WindowSpec:
        """An ordered window over the rows of one slice."""
        return Window.partitionBy(
            *self.group, *([SLICE_COL] if self.splits_any else [])
        ).orderBy(*self.order)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice number, which is non-decreasing in sort order, and its group's last slice number."""
        sliced = df.withColumns({SLICE_COL: F.lit(0), LAST_SLICE_COL: F.lit(0)})
        for stride in _STRIDES:
            if stride <= self.most_cuts_per_group:
                sliced = self._narrow(sliced, stride)
        return sliced

    def _narrow(self, sliced: DataFrame, stride: int) -> DataFrame:
        sort_key = F.struct(*self.order)
        start = F.col("_from")
        end = F.col(f"_until_{stride}")
        ranges = self.limits.filter(f"_number % {stride} = 0").select(
            "_group", "_number", "_last", start, end
        )
        join_conditions = [
            *(F.col(name).eqNullSafe(F.col("_group")[name]) for name in self.group),
            F.expr(
                f"{SLICE_COL} = _number - _number % {16 * stride}"
                if stride < _STRIDES[0]
                else "true"
            ),
            start.isNull() | (start <= sort_key),
            end.isNull() | (sort_key < end),
        ]
        slice_cols = {
            SLICE_COL: F.coalesce("_number", SLICE_COL),
            LAST_SLICE_COL: F.coalesce("_last", LAST_SLICE_COL),
        }
        return (
            sliced.join(F.broadcast(ranges), join_conditions, "left")
            .withColumns(slice_cols)
            .select(sliced.columns)
        )


def plan_slices(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> SlicePlan:
    """Detect hot groups and compute their slice boundaries in a single pass over ``df``."""
    spark = df.sparkSession
    max_samples = _SAMPLES_PER_SLICE * min(
        _MAX_BOUNDARIES, _BOUNDARIES_PER_PARTITION * get_shuffle_partitions(spark)
    )
    sample = df.select(*group_cols, *order_cols).sample(
        min(1.0, _SAMPLES_PER_SLICE / get_max_rows_per_group(spark)), seed=0
    )
    with cached(
        sample.select(
            F.struct(*group_cols).alias("_group"),
            F.struct(*order_cols).alias("_position"),
        )
    ) as sampled_keys:
        n_samples, max_group_size = (
            sampled_keys.groupBy("_group")
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        fraction = min(1.0, max_samples / (n_samples or 1))
        if fraction * (max_group_size or 0) < 2 * _SAMPLES_PER_SLICE:
            return SlicePlan(group_cols, order_cols)
        bounds, metrics = materialize_with_metrics(
            _compute_slice_bounds(sampled_keys.sample(fraction, seed=1)),
            "slices",
            most=F.max("_last"),
        )
    return SlicePlan(group_cols, order_cols, bounds, metrics["most"])


def _compute_slice_bounds(sampled_keys: DataFrame) -> DataFrame:
    """Return the number, lower bound and per-stride exclusive upper bounds for each slice of a hot group."""
    group_window = Window.partitionBy("_group")
    ranked = sampled_keys.withColumn(
        "_rank", F.row_number().over(group_window.orderBy("_position")) - 1
    )
    rank_window = group_window.orderBy("_rank")
    bounds = ranked.filter(f"_rank % {_SAMPLES_PER_SLICE} = 0").select(
        "_group",
        (F.row_number().over(rank_window) - 1).alias("_number"),
        (F.count("*").over(group_window) - 1).cast("int").alias("_last"),
        F.when(F.col("_rank") > 0, F.col("_position")).alias("_from"),
        *(
            F.lead("_position", stride).over(rank_window).alias(f"_until_{stride}")
            for stride in _STRIDES
        ),
    )
    return bounds.filter("_last > 0")


def with_preceding_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **conditions: Column,
) -> DataFrame:
    """Add a column per named condition counting the group's preceding rows that match. Group keys must be non-null.

    Hot groups are counted per slice, and each slice is then offset by the totals of the preceding slices.
    """
    slice_plan = plan_slices(df, group_cols, order_cols)
    sliced = slice_plan.assign(df)
    preceding_rows = slice_plan.window.rowsBetween(Window.unboundedPreceding, -1)
    counted = sliced.withColumns(
        {
            name: F.count_if(cond).over(preceding_rows)
            for name, cond in conditions.items()
        }
    )
    if slice_plan.splits_any:
        hot_slices = sliced.filter(F.col(LAST_SLICE_COL) > 0).groupBy(
            *group_cols, SLICE_COL
        )
        totals = hot_slices.agg(
            *(F.count_if(cond).alias(name) for name, cond in conditions.items())
        )
        preceding_slices = (
            Window.partitionBy(*group_cols)
            .orderBy(SLICE_COL)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offset = F.struct(
            *(F.sum(name).over(preceding_slices).alias(name) for name in conditions)
        )
        # Safe to broadcast: there is one offset per hot slice, and the number of slice boundaries is capped.
        offsets = F.broadcast(
            totals.select(*group_cols, SLICE_COL, offset.alias("_offset"))
        )
        counted = counted.join(offsets, [*group_cols, SLICE_COL], "left").withColumns(
            {
                name: F.col(name) + F.zeroifnull(F.col("_offset")[name])
                for name in conditions
            }
        )
    return counted.select(*df.columns, *conditions)


def with_next_value(
    df: DataFrame, group_cols: Sequence[str], order_col: str, target_col: str
) -> DataFrame:
    """Add ``target_col`` with the group's next higher value of ``order_col``, which must be unique within the group.

    The last row of a slice takes the first value of the next non-empty slice. Group keys must be non-null.
    """
    slice_plan = plan_slices(df, group_cols, [order_col])
    sliced = slice_plan.assign(df)
    result = sliced.withColumn(target_col, F.lead(order_col).over(slice_plan.window))
    if slice_plan.splits_any:
        slice_starts = (
            sliced.filter(F.col(LAST_SLICE_COL) > 0)
            .groupBy(*group_cols, SLICE_COL)
            .agg(F.min(order_col).alias("_first"))
        )
        next_start = F.lead("_first").over(
            Window.partitionBy(*group_cols).orderBy(SLICE_COL)
        )
        result = result.join(
            F.broadcast(slice_starts.withColumn("_first", next_start)),
            [*group_cols, SLICE_COL],
            "left",
        )
        result = result.withColumn(target_col, F.coalesce(target_col, "_first"))
    return result.select(*df.columns, target_col)
