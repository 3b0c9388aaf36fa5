"""As-of (point-in-time) joins against a version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markroute.operators.joins import fits_broadcast, total_bytes
from markroute.operators.slices import LAST_SLICE_COL, SLICE_COL, SlicePlan, plan_slices

# A broadcast join compares each row with every version of its key. Above this limit, sorting is cheaper.
_MAX_VERSIONS_TO_SCAN = 128


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    *,
    valid_from: str = "edited_at",
    tiebreak: str = "edit_id",
    traffic: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join each row to the version of its key that was effective at the time in column ``at``.

    The effective version has the latest ``valid_from`` at or before that time, with ties broken by the highest
    ``tiebreak``, an integer. A null ``valid_from`` means no lower bound, and duplicate versions count once.
    Each input row produces exactly one output row, with nulls if its key or time is null or no version applies.

    A small history is broadcast. A large one is unioned and sorted with the rows, with hot keys split into slices.
    Hot keys are detected from ``traffic`` if provided, a cheaper input with the same columns as ``rows``.
    Sizing the history costs a scan and a shuffle, so disable ``may_broadcast`` if it is about as large as ``rows``.
    """
    versions = versions.filter(F.col(key).isNotNull())
    history = versions.select(
        F.col(key).alias("_key"),
        F.col(valid_from).alias("_time"),
        F.col(tiebreak).cast("bigint").alias("_tiebreak"),
        F.struct(
            *(name for name in versions.columns if name not in (key, valid_from))
        ).alias("_version"),
    )
    if may_broadcast and _should_broadcast(rows.sparkSession, versions, key):
        joined = _join_intervals(rows, history, key, at)
    else:
        renames = {key: "_key", at: "_time"}
        traffic = (rows if traffic is None else traffic).select(rows.columns)
        timeline = _forward_fill_versions(
            rows.withColumnsRenamed(renames),
            history,
            traffic.withColumnsRenamed(renames),
        )
        joined = timeline.withColumns(
            {key: F.col("_key").cast(rows.schema[key].dataType), at: F.col("_time")}
        )
    return joined.select(*rows.columns, "_version.*")


def _should_broadcast(spark: SparkSession, versions: DataFrame, key: str) -> bool:
    key_stats = versions.groupBy(key).agg(
        F.count("*").alias("_versions"), total_bytes(versions.schema).alias("_size")
    )
    max_versions, size = key_stats.agg(F.max("_versions"), F.sum("_size")).first()
    return (max_versions or 0) <= _MAX_VERSIONS_TO_SCAN and fits_broadcast(
        spark, size or 0
    )


def _join_intervals(
    rows: DataFrame, history: DataFrame, key: str, at: str
) -> DataFrame:
    window = Window.partitionBy("_key").orderBy("_time", "_tiebreak")
    intervals = history.withColumns(
        {
            "_until": F.lead("_time").over(window),
            "_is_last": F.lead("_key").over(window).isNull(),
        }
    )
    has_started = F.coalesce("_time", at) <= F.col(at)
    has_not_ended = F.col("_is_last") | (F.col(at) < F.col("_until"))
    return rows.join(
        F.broadcast(intervals),
        (F.col(key) == F.col("_key")) & has_started & has_not_ended,
        "left",
    )


def _forward_fill_versions(
    rows: DataFrame, history: DataFrame, traffic: DataFrame
) -> DataFrame:
    # Rows sort after versions with the same timestamp. The row hash lets a burst at one timestamp span slices.
    order_cols = ["_time", "_is_row", "_spread"]
    row_markers = {"_is_row": F.lit(True), "_spread": F.xxhash64(*rows.columns)}
    history = history.withColumns(
        {"_is_row": F.lit(False), "_spread": F.col("_tiebreak")}
    )
    slice_plan = plan_slices(
        _union_by_name(traffic.withColumns(row_markers), history), ["_key"], order_cols
    )

    if slice_plan.splits_any:
        # Identical versions cannot be split across slices, so deduplicate them.
        timeline = slice_plan.assign(
            _union_by_name(rows.withColumns(row_markers), history.distinct())
        )
        timeline = _union_by_name(
            timeline, _initial_slice_versions(history, slice_plan)
        )
    else:
        timeline = _union_by_name(rows.withColumns(row_markers), history)
    fill_window = slice_plan.window.orderBy(
        "_time", "_is_row", "_tiebreak"
    ).rowsBetween(Window.unboundedPreceding, 0)
    effective_version = F.when(
        F.col("_time").isNotNull(),
        F.last("_version", ignorenulls=True).over(fill_window),
    )
    return timeline.withColumn("_version", effective_version).filter("_is_row")


def _initial_slice_versions(history: DataFrame, slice_plan: SlicePlan) -> DataFrame:
    """Return the version each slice of a hot key inherits from earlier slices. It has no time, so it sorts first."""
    latest_per_slice = (
        slice_plan.assign(history)
        .filter(F.col(SLICE_COL) < F.col(LAST_SLICE_COL))
        .groupBy("_key", SLICE_COL, LAST_SLICE_COL)
        .agg(F.max_by("_version", F.struct("_time", "_tiebreak")).alias("_version"))
    )
    end_slice = F.coalesce(
        F.lead(SLICE_COL).over(Window.partitionBy("_key").orderBy(SLICE_COL)),
        LAST_SLICE_COL,
    )
    target_slice = F.explode(F.sequence(F.col(SLICE_COL) + 1, F.col("_reaches")))
    return latest_per_slice.withColumn("_reaches", end_slice).select(
        "_key", "_version", F.lit(False).alias("_is_row"), target_slice.alias(SLICE_COL)
    )


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)
