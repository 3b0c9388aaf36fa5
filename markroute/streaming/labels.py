"""Point-in-time labelling of a message stream against a scale with streaming edits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from markroute.operators.as_of import as_of_join
from markroute.operators.columns import parse_keys
from markroute.operators.joins import join_many_to_one
from markroute.plans.grades import publish_day
from markroute.storage import cached
from markroute.streaming.live import LiveTable

_MESSAGE_COLUMNS = ["message_id", "mark", "publish_time"]


class LabelsInForce(LiveTable):
    """Maintains each valid message's label as of its publish time, along with the edit that set the label.

    A stream-stream join would need a watermark to know when no earlier edit can arrive. Instead, messages
    are labelled immediately from the edits received so far, and late edits relabel the stored messages
    they affect, so the result does not depend on which stream is ahead.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._versions = self._table(
            "versions",
            "mark bigint, edited_at timestamp_ntz, edit_id bigint, satisfaction string",
        )
        self._labels = self._table(
            "labels",
            "message_id bigint, mark int, satisfaction string, edit_id bigint, publish_time timestamp_ntz, "
            "publish_day date",
            key=["message_id"],
            day="publish_day",
        )

    def start(
        self,
        feed: DataFrame,
        scale: DataFrame,
        edits: DataFrame,
        *,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the query. ``scale`` holds the initial labels, before any edits, and is only read in batch 0.

        The two streams are unioned into one query so that a single checkpoint tracks the progress of both.
        """
        messages = parse_keys(feed).filter("mark IS NOT NULL").select(_MESSAGE_COLUMNS)
        edit_structs = edits.select(
            F.struct("mark", "edited_at", "edit_id", "satisfaction").alias("edit")
        )
        return self._start(
            messages.unionByName(edit_structs, allowMissingColumns=True),
            partial(self._update, scale),
            every,
        )

    def _update(self, scale: DataFrame, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as cached_batch:
            edits = cached_batch.filter("edit IS NOT NULL").select("edit.*")
            to_label = cached_batch.filter("edit IS NULL").select(_MESSAGE_COLUMNS)
            if batch_id == 0:
                versions = edits.unionByName(
                    scale.select("mark", "satisfaction"), allowMissingColumns=True
                )
                self._versions.merge(versions.hint("rebalance"), batch_id)
            elif not edits.isEmpty():
                self._versions.merge(edits.hint("rebalance"), batch_id)
                scope = self._labels.reach(
                    edits.selectExpr("date(edited_at) AS publish_day"), onwards=True
                )
                stored = self._labels.read(
                    within=scope,
                    matching=edits.select("mark").distinct(),
                    before=batch_id,
                )
                to_label = to_label.unionByName(_find_affected_messages(stored, edits))
            labelled = as_of_join(
                to_label.distinct(),
                self._versions.read(),
                "mark",
                "publish_time",
                traffic=to_label,
            )
            self._labels.merge(labelled.select("*", publish_day()), batch_id)

    def read(self) -> DataFrame:
        return self._labels.read().drop("publish_time", "publish_day")


def _find_affected_messages(stored: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the stored messages published at or after the earliest new edit to their mark."""
    first_edits = edits.groupBy("mark").agg(F.min("edited_at").alias("since"))
    return (
        join_many_to_one(stored, first_edits, ["mark"], "inner")
        .filter("publish_time >= since")
        .select(_MESSAGE_COLUMNS)
    )
