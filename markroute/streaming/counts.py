"""Running counts of message traffic. Both jobs keep a small amount of state in Spark's state store."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from markroute.functions.times import floor_time
from markroute.operators.lookup import lookup_enrich
from markroute.plans.grades import Scale, extract_grades, load_scale
from markroute.streaming.live import LiveTable


class HourlyRouteCounts(LiveTable):
    """Counts the deliveries routed to each branch, per publish hour and mark. The state is five rows per hour."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = self._table(
            "counts",
            "hour_start timestamp_ntz, mark int, route string, satisfaction string, n_rows bigint",
            key=["hour_start", "mark"],
        )

    def start(
        self, feed: DataFrame, scale: Scale, *, every: str | None = None
    ) -> StreamingQuery:
        labels = load_scale(self.spark, scale, skip_wide_marks=True)

        def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
            self._counts.merge(lookup_enrich(batch_df, labels, "mark"), batch_id)

        hour = floor_time(F.col("publish_time"), timedelta(hours=1)).alias("hour_start")
        counts_df = (
            extract_grades(feed)
            .groupBy(hour, "mark", "route")
            .agg(F.count("*").alias("n_rows"))
        )
        return self._start_small_aggregate(counts_df, upsert_counts, every, "update")

    def read(self) -> DataFrame:
        return self._counts.read()


class HotKeys(LiveTable):
    """Detects hot keys (heavy hitters) using one frequent-items sketch per column instead of exact per-id counts.

    For a column with N non-null rows, the threshold is ``share * N`` rows. Every id at or above it is reported,
    no id below half of it is reported, and the error in ``approx_rows`` is less than a quarter of the threshold.
    """

    def __init__(self, spark: SparkSession, folder: str, share: float = 0.005):
        super().__init__(spark, folder)
        self._share = share
        self._keys = self._table(
            "keys",
            "key_name string, key_value bigint, approx_rows bigint",
            key=["key_name", "key_value"],
        )

    def start(
        self,
        feed: DataFrame,
        columns: Sequence[str] = ("outlet_id", "respondent_id"),
        *,
        every: str | None = None,
    ) -> StreamingQuery:
        # With m counters, the sketch's error is at most 3.5 N / m, regardless of input or merge order.
        n_counters = math.ceil(16 / self._share)
        n_candidates = math.ceil(2 / self._share)
        keys_df = feed.unpivot([], list(columns), "key_name", "key_value").filter(
            "key_value IS NOT NULL"
        )
        top_keys_df = keys_df.groupBy("key_name").agg(
            F.count("*").alias("n_rows"),
            F.expr(f"approx_top_k(key_value, {n_candidates}, {n_counters})").alias(
                "top"
            ),
        )
        return self._start_small_aggregate(top_keys_df, self._update, every, "complete")

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = batch_df.select(
            "key_name", "n_rows", F.inline("top").alias("key_value", "approx_rows")
        )
        hot_keys_df = candidates_df.filter(
            F.col("approx_rows") >= 0.75 * self._share * F.col("n_rows")
        )
        self._keys.replace(self._keys.read(before=batch_id), hot_keys_df, batch_id)

    def read(self) -> DataFrame:
        return self._keys.read()
