"""Streaming upsert of each customer's latest grade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from markroute.operators.lookup import lookup_enrich
from markroute.operators.ranking import latest_per_key
from markroute.plans.grades import Scale, extract_grades, load_scale
from markroute.streaming.live import LiveTable

_ORDER_COLUMNS = ("publish_time", "message_id")


class LatestMarks(LiveTable):
    """Maintains the latest grade per respondent, ordered by publish time and then message id.

    The table resolves key conflicts by that ordering, so each batch upserts its latest rows without reading
    existing data, and a late or duplicate message can never overwrite a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._marks = self._table(
            "marks",
            "respondent_id bigint, message_id bigint, publish_time timestamp_ntz, mark int, satisfaction string",
            key=["respondent_id"],
            precedence=_ORDER_COLUMNS,
        )

    def start(
        self, feed: DataFrame, scale: Scale, *, every: str | None = None
    ) -> StreamingQuery:
        scale_lookup = load_scale(self.spark, scale, skip_wide_marks=True)

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            latest = latest_per_key(batch, ["respondent_id"], _ORDER_COLUMNS)
            self._marks.merge(lookup_enrich(latest, scale_lookup, "mark"), batch_id)

        grades = extract_grades(feed.filter("respondent_id IS NOT NULL"))
        return self._start(
            grades.select("respondent_id", *_ORDER_COLUMNS, "mark"), upsert_batch, every
        )

    def read(self) -> DataFrame:
        return self._marks.read()
