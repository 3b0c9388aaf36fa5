"""Streak detection: consecutive low grades from the same customer."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from markroute.operators.joins import join_many_to_one, estimate_size_bytes
from markroute.operators.slices import with_preceding_counts
from markroute.plans.grades import extract_grades, publish_day
from markroute.sinks.days import PruningScope, key_to_cell
from markroute.sinks.merge import MergeTable
from markroute.storage import cached
from markroute.streaming.live import LiveTable, insert_new_messages

_RUN_KEYS = ["respondent_id", "run"]
_RUN_SCHEMA = "respondent_id bigint, first_message_id bigint, last_message_id bigint, n_messages bigint"


def build_daily_run_parts(grades: DataFrame, open_run_parts: DataFrame) -> DataFrame:
    """Aggregate each run of low grades by day, with ``ended_on`` set to the day of the high grade that ends it.

    This is a gaps-and-islands grouping: low grades with the same number of preceding high grades form one run.
    ``open_run_parts`` holds the parts of the run still open before each respondent's first row in ``grades``.
    """
    is_low = F.col("is_low")
    numbered = with_preceding_counts(
        grades,
        ["respondent_id"],
        ["publish_time", "message_id"],
        run=~is_low,
        place=F.lit(True),
    )
    low_position = F.when(is_low, F.col("place"))
    parts = numbered.groupBy(*_RUN_KEYS, "publish_day").agg(
        F.min_by("message_id", low_position).alias("first_message_id"),
        F.max_by("message_id", low_position).alias("last_message_id"),
        F.count_if(is_low).alias("n_messages"),
        F.bool_or(~is_low).alias("is_end"),
    )
    parts = parts.unionByName(
        open_run_parts.withColumn("run", F.lit(0)), allowMissingColumns=True
    )
    ended_on = F.max(F.when(F.col("is_end"), F.col("publish_day"))).over(
        Window.partitionBy(_RUN_KEYS)
    )
    return (
        parts.withColumn("ended_on", ended_on).filter("n_messages > 0").drop("is_end")
    )


def merge_run_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_RUN_KEYS, "ended_on").agg(
        F.min_by("first_message_id", "publish_day").alias("first_message_id"),
        F.max_by("last_message_id", "publish_day").alias("last_message_id"),
        F.sum("n_messages").alias("n_messages"),
    )


class LowStreaks(LiveTable):
    """Tracks maximal runs of at least ``min_length`` low grades per respondent, ordered by publish time and message id.

    A late grade can extend, split or remove a streak. Each batch therefore reprocesses its respondents
    from the day of their earliest new grade, resuming from the stored parts of the run open at the start of
    that day. Runs are partitioned by end day, with open runs in the null partition, and clustered by respondent
    within each day. This avoids scanning older history or other respondents' data.
    """

    def __init__(self, spark: SparkSession, folder: str, min_length: int = 3):
        super().__init__(spark, folder)
        self._min_length = min_length
        self._seen = self._table(
            "seen",
            "message_id bigint, respondent_id bigint, publish_time timestamp_ntz, is_low boolean, publish_day date",
            day="publish_day",
            cell=key_to_cell("respondent_id"),
        )
        layout = {
            "key": ["respondent_id", "first_message_id"],
            "day": "ended_on",
            "cell": key_to_cell("respondent_id"),
        }
        self._overnight = self._table(
            "overnight", f"{_RUN_SCHEMA}, publish_day date, ended_on date", **layout
        )
        self._streaks = self._table(
            "streaks", f"{_RUN_SCHEMA}, ended_on date", **layout
        )

    def start(self, feed: DataFrame, *, every: str | None = None) -> StreamingQuery:
        grades = extract_grades(feed.filter("respondent_id IS NOT NULL"))
        columns = [
            "message_id",
            "respondent_id",
            "publish_time",
            "is_low",
            publish_day(),
        ]
        return self._start(grades.select(columns), self._update, every)

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        new_grades = insert_new_messages(self._seen, batch, batch_id)
        with ExitStack() as stack:

            def cache(df: DataFrame) -> DataFrame:
                return stack.enter_context(cached(df))

            start_days = cache(
                new_grades.groupBy("respondent_id").agg(
                    F.min("publish_day").alias("since")
                )
            )
            tables = [self._seen, self._overnight, self._streaks]
            seen, overnight, streaks = (
                map(cache, _read_state_since(tables, start_days, batch_id))
                if batch_id
                else _create_empty_state(tables)
            )
            grades = new_grades.unionByName(seen.drop("since"))
            parts = cache(
                build_daily_run_parts(
                    grades, overnight.filter("publish_day < since").drop("since")
                )
            )
            self._overnight.replace(
                overnight, parts.filter("NOT publish_day <=> ended_on"), batch_id
            )
            self._streaks.replace(
                streaks,
                merge_run_parts(parts).filter(F.col("n_messages") >= self._min_length),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self._streaks.read().drop("ended_on")


def _create_empty_state(tables: list[MergeTable]) -> list[DataFrame]:
    return [
        table.read(before=0).withColumn("since", F.lit(None).cast("date"))
        for table in tables
    ]


def _read_state_since(
    tables: list[MergeTable], start_days: DataFrame, batch_id: int
) -> list[DataFrame]:
    """Read each table's rows for the given respondents where the partition day is null or on or after ``since``."""
    size_bytes = estimate_size_bytes(start_days)
    scope = PruningScope.of(
        start_days, "since", key_to_cell("respondent_id"), onwards=True
    )

    def read_affected_rows(table: MergeTable) -> DataFrame:
        day = F.col(table.day)
        recent = table.read(within=scope, before=batch_id)
        matched = join_many_to_one(
            recent, start_days, ["respondent_id"], "inner", size=size_bytes
        )
        return matched.filter(day.isNull() | (day >= F.col("since")))

    return [read_affected_rows(table) for table in tables]
