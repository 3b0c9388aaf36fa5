"""Alerts for outlets whose grades are mostly low within a sliding 24-hour window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from markroute.functions.times import floor_time
from markroute.plans.grades import extract_grades, publish_day
from markroute.sinks.days import key_to_cell, to_partition_day
from markroute.storage import cached
from markroute.streaming.live import LiveTable, insert_new_messages

WINDOW = timedelta(hours=24)
SLIDE = timedelta(hours=6)

_SLIDES_PER_WINDOW = WINDOW // SLIDE


def count_per_slide(grades_df: DataFrame) -> DataFrame:
    """Count total and low grades per outlet and six-hour slide interval of ``graded_at``."""
    return grades_df.groupBy(
        "outlet_id", floor_time(F.col("graded_at"), SLIDE).alias("slide")
    ).agg(F.count("*").alias("n_grades"), F.count_if("is_low").alias("n_low"))


def _explode_slide_offsets(offsets: range) -> Column:
    return F.explode(
        F.array(*(F.col("slide") + F.lit(offset * SLIDE) for offset in offsets))
    )


def _sum_counts(counts_df: DataFrame, *keys: str) -> DataFrame:
    return counts_df.groupBy(*keys).agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_grades", "n_low", "n_new", "n_new_low")
        )
    )


class LowShareAlerts(LiveTable):
    """Tracks windows in which an outlet has at least ``min_grades`` grades and at least ``min_low_percent`` are low.

    Counts are stored per outlet and slide. Each batch increments them and re-evaluates only the affected
    windows. An alert is retracted if late high grades bring the window's low share back below the threshold.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_grades: int = 10,
        min_low_percent: int = 60,
    ):
        super().__init__(spark, folder)
        self._min_grades = min_grades
        self._min_low_percent = min_low_percent
        self._seen = self._seen_table(
            "outlet_id bigint, graded_at timestamp_ntz, is_low boolean"
        )
        self._slides = self._table(
            "slides",
            "outlet_id bigint, slide timestamp_ntz, n_grades bigint, n_low bigint, day date",
            key=["outlet_id", "slide"],
            day="day",
            cell=key_to_cell("outlet_id"),
        )
        self._alerts = self._table(
            "alerts",
            "outlet_id bigint, window_start timestamp_ntz, n_grades bigint, n_low bigint",
            key=["outlet_id", "window_start"],
        )

    def start(self, feed: DataFrame, *, every: str | None = None) -> StreamingQuery:
        grades_df = extract_grades(feed.dropna(subset=["outlet_id", "graded_at"]))
        columns = [
            "message_id",
            "publish_time",
            "outlet_id",
            "graded_at",
            "is_low",
            publish_day(),
        ]
        return self._start(grades_df.select(columns), self._update, every)

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_counts_df = count_per_slide(
            insert_new_messages(self._seen, batch_df, batch_id)
        )
        counts_df = new_counts_df.selectExpr(
            "*", "n_grades AS n_new", "n_low AS n_new_low"
        )
        if batch_id > 0:
            counts_df = counts_df.unionByName(
                self._sharing_a_window(new_counts_df, batch_id),
                allowMissingColumns=True,
            )
        with cached(_sum_counts(counts_df, "outlet_id", "slide")) as slides_df:
            self._slides.merge(
                slides_df.filter("n_new > 0").withColumn(
                    "day", to_partition_day(F.col("slide"))
                ),
                batch_id,
            )
            # Explode pre-aggregated counts, rather than individual grades, into the overlapping windows.
            exploded_df = slides_df.withColumn(
                "window_start", _explode_slide_offsets(range(1 - _SLIDES_PER_WINDOW, 1))
            )
            windows_df = _sum_counts(exploded_df, "outlet_id", "window_start").filter(
                "n_new > 0"
            )
            is_alert = self._is_alert(F.col("n_grades"), F.col("n_low"))
            was_alert = self._is_alert(
                F.expr("n_grades - n_new"), F.expr("n_low - n_new_low")
            )
            self._alerts.merge(
                windows_df.filter(is_alert | was_alert), batch_id, removed=~is_alert
            )

    def _sharing_a_window(self, new_counts_df: DataFrame, batch_id: int) -> DataFrame:
        nearby_slides = _explode_slide_offsets(
            range(1 - _SLIDES_PER_WINDOW, _SLIDES_PER_WINDOW)
        )
        outlet_days_df = (
            new_counts_df.withColumn("slide", nearby_slides)
            .select("outlet_id", to_partition_day(F.col("slide")).alias("day"))
            .distinct()
        )
        return self._slides.read(
            within=self._slides.reach(outlet_days_df),
            matching=outlet_days_df,
            before=batch_id,
        ).drop("day")

    def _is_alert(self, n_grades: Column, n_low: Column) -> Column:
        return (n_grades >= self._min_grades) & (
            100 * n_low >= self._min_low_percent * n_grades
        )

    def read(self) -> DataFrame:
        return self._alerts.read()
