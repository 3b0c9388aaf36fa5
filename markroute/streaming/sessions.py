"""Sessionization: reduce a customer's repeated grades during one visit to a single final grade."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from markroute.functions.times import floor_time
from markroute.plans.grades import extract_grades, publish_day
from markroute.sinks.days import key_to_cell, to_partition_day
from markroute.storage import cached
from markroute.streaming.live import LiveTable, insert_new_messages

_SESSION_KEYS = ["respondent_id", "outlet_id"]
_ONE_DAY = timedelta(days=1)


def merge_sessions(
    grades: DataFrame, gap: timedelta, existing: DataFrame | None = None
) -> DataFrame:
    """Sessionize deduplicated grades, merging them with any ``existing`` sessions that they extend or bridge.

    Grades in the same time bucket of width ``gap`` always share a session, so each bucket is pre-aggregated.
    The window then processes at most one row per bucket, no matter how many grades a hot key has.
    """
    events = grades.selectExpr(
        *_SESSION_KEYS,
        "graded_at AS first_at",
        "graded_at AS last_at",
        "message_id AS last_message_id",
        "mark AS final_mark",
        "1 AS n_messages",
    )
    partial_sessions = _aggregate_sessions(
        events.groupBy(*_SESSION_KEYS, floor_time(F.col("first_at"), gap))
    )
    if existing is not None:
        partial_sessions = partial_sessions.unionByName(
            existing.select(partial_sessions.columns)
        )

    window = Window.partitionBy(_SESSION_KEYS).orderBy("first_at", "last_message_id")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flag = partial_sessions.withColumn(
        "opens", F.col("first_at") - prev_max_end > F.lit(gap)
    )
    session_id = F.count_if("opens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return _aggregate_sessions(
        with_start_flag.withColumn("session", session_id).groupBy(
            *_SESSION_KEYS, "session"
        )
    )


def _aggregate_sessions(grouped: GroupedData) -> DataFrame:
    summary = grouped.agg(
        F.min("first_at").alias("first_at"),
        F.max(F.struct("last_at", "last_message_id", "final_mark")).alias("last"),
        F.sum("n_messages").alias("n_messages"),
    )
    return summary.select(*_SESSION_KEYS, "first_at", "last.*", "n_messages")


class GradingSessions(LiveTable):
    """Maintains one row per session: a respondent's grades at one outlet with no inactivity longer than ``gap``.

    Spark's session windows either need a watermark, which would drop late grades, or re-emit all sessions in
    every batch. Instead, each batch recomputes only the sessions for its own keys on the surrounding days.
    Sessions are partitioned by start day, except those longer than a day, which go in the null partition.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self._gap = gap
        self._seen = self._seen_table(
            "respondent_id bigint, outlet_id bigint, graded_at timestamp_ntz, mark int"
        )
        self._sessions = self._table(
            "sessions",
            "respondent_id bigint, outlet_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, "
            "n_messages bigint, final_mark int, last_message_id bigint, day date",
            key=[*_SESSION_KEYS, "first_at"],
            day="day",
            cell=key_to_cell(*_SESSION_KEYS),
        )

    def start(self, feed: DataFrame, *, every: str | None = None) -> StreamingQuery:
        grades = extract_grades(feed.dropna(subset=[*_SESSION_KEYS, "graded_at"]))
        columns = [
            "message_id",
            "publish_time",
            *_SESSION_KEYS,
            "graded_at",
            "mark",
            publish_day(),
        ]
        return self._start(grades.select(columns), self._update, every)

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        new_grades = insert_new_messages(self._seen, batch, batch_id)
        day = F.when(
            F.col("last_at") - F.col("first_at") <= F.lit(_ONE_DAY),
            to_partition_day(F.col("first_at")),
        )
        if batch_id == 0:
            self._sessions.merge(
                merge_sessions(new_grades, self._gap).withColumn("day", day), batch_id
            )
            return
        with cached(self._within_reach(new_grades, batch_id)) as existing:
            merged = merge_sessions(new_grades, self._gap, existing)
            self._sessions.replace(existing, merged.withColumn("day", day), batch_id)

    def _within_reach(self, new_grades: DataFrame, batch_id: int) -> DataFrame:
        start_day = to_partition_day(F.col("graded_at") - F.lit(_ONE_DAY + self._gap))
        end_day = to_partition_day(F.col("graded_at") + F.lit(self._gap))
        days = F.explode(
            F.array_append(F.sequence(start_day, end_day), F.lit(None).cast("date"))
        )
        scope = self._sessions.reach(
            new_grades.select(*_SESSION_KEYS, days.alias("day"))
        )
        return self._sessions.read(
            within=scope,
            matching=new_grades.select(_SESSION_KEYS).distinct(),
            before=batch_id,
        )

    def read(self) -> DataFrame:
        return self._sessions.read().drop("last_message_id", "day")
