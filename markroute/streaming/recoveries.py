"""Recovery detection: a low grade followed by a high grade from the same customer."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from markroute.functions.times import EPOCH, micros_between, utc_literal
from markroute.operators.as_of import as_of_join
from markroute.plans.grades import extract_grades, publish_day
from markroute.sinks.days import key_to_cell
from markroute.storage import cached
from markroute.streaming.live import LiveTable, insert_new_messages

_GRADES_SCHEMA = "message_id bigint, respondent_id bigint, publish_time timestamp_ntz, is_low boolean, publish_day date"


def with_next_high_grade(
    grades: DataFrame, within: timedelta, *, may_broadcast: bool = True
) -> DataFrame:
    """Return each low grade with its respondent's next high grade as ``recovery``, if at most ``within`` later.

    Uses an as-of join on negated timestamps, which avoids a cross product of lows and highs for hot keys.
    """
    negated_micros = micros_between(F.col("publish_time"), utc_literal(EPOCH))
    # These high-grade columns can be derived from the join result, so only the rest are shuffled and sorted.
    derived_cols = {
        "message_id": F.bitwise_not("precedence"),
        "respondent_id": F.col("respondent_id"),
        "is_low": F.lit(False),
    }
    lows = grades.filter("is_low").withColumn("backwards", negated_micros - 1)
    highs = grades.filter("NOT is_low").select(
        "respondent_id",
        negated_micros.alias("backwards"),
        F.bitwise_not("message_id").alias("precedence"),
        F.struct(*(name for name in grades.columns if name not in derived_cols)).alias(
            "recovery"
        ),
    )
    join_options = {"valid_from": "backwards", "tiebreak": "precedence"}
    matched = as_of_join(
        lows,
        highs,
        "respondent_id",
        "backwards",
        **join_options,
        may_broadcast=may_broadcast,
    )
    is_in_window = F.col("recovery.publish_time") - F.col("publish_time") <= F.lit(
        within
    )
    recovery = F.struct(
        *(
            derived_cols.get(name, F.col("recovery")[name]).alias(name)
            for name in grades.columns
        )
    )
    return matched.select(
        *grades.columns, F.when(is_in_window, recovery).alias("recovery")
    )


class LowRecoveries(LiveTable):
    """Tracks each low grade and its respondent's next high grade, if at most ``within`` later (default: one week).

    Ties are broken by lowest message id. Each batch reads only its respondents' grades from the surrounding
    days, and upserts only the low grades that are new or have a new recovery.
    """

    def __init__(
        self, spark: SparkSession, folder: str, within: timedelta = timedelta(hours=168)
    ):
        super().__init__(spark, folder)
        self._within = within
        self._seen = self._table(
            "seen", _GRADES_SCHEMA, day="publish_day", cell=key_to_cell("respondent_id")
        )
        self._recoveries = self._table(
            "recoveries",
            "message_id bigint, respondent_id bigint, recovery_id bigint, recovered_at timestamp_ntz",
            key=["message_id"],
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
        if batch_id == 0:
            # The insert writes these same rows, so it populates the cache and nothing has to be read back.
            with cached(batch.distinct()) as df:
                insert_new_messages(self._seen, batch, batch_id)
                # In a backlog, high grades grow with low grades, so a broadcast size check is not worthwhile.
                self._store(
                    with_next_high_grade(
                        df.drop("publish_day"), self._within, may_broadcast=False
                    ),
                    batch_id,
                )
            return
        new_grades = insert_new_messages(self._seen, batch, batch_id)
        grades = new_grades.withColumn("is_fresh", F.lit(True))
        grades = grades.unionByName(
            self._around(new_grades, batch_id).withColumn("is_fresh", F.lit(False))
        )
        with cached(grades.drop("publish_day")) as df:
            self._store(
                with_next_high_grade(df, self._within).filter(
                    "is_fresh OR recovery.is_fresh"
                ),
                batch_id,
            )

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        recovery_cols = {
            "recovery_id": F.col("recovery.message_id"),
            "recovered_at": F.col("recovery.publish_time"),
        }
        self._recoveries.merge(updates.withColumns(recovery_cols), batch_id)

    def _around(self, new_grades: DataFrame, batch_id: int) -> DataFrame:
        n_days = math.ceil(self._within / timedelta(days=1))
        days = F.explode(
            F.sequence(
                F.date_sub("publish_day", n_days), F.date_add("publish_day", n_days)
            )
        )
        keys = (
            new_grades.select("respondent_id", "publish_day")
            .distinct()
            .withColumn("publish_day", days)
            .distinct()
        )
        return self._seen.read(
            within=self._seen.reach(keys), matching=keys, before=batch_id
        )

    def read(self) -> DataFrame:
        return self._recoveries.read()
