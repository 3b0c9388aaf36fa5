"""Decode marks to their labels and log the results."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from markroute.operators.lookup import lookup_replace
from markroute.operators.taps import log_tap
from markroute.plans.grades import DECODED_LOG_TEMPLATE, build_word_lookup
from markroute.sources.inline import inline_rows
from markroute.sources.tables import table_scan


def decode_marks(
    spark: SparkSession, marks: DataFrame | str | Iterable[int | None]
) -> DataFrame:
    """Replace each ``mark`` with its built-in ``word`` (null if unmatched) and log one ``line`` per row.

    ``marks`` can be a DataFrame, a table name or an iterable of values. Other columns pass through unchanged.
    """
    if isinstance(marks, str):
        marks = table_scan(spark, marks)
    elif not isinstance(marks, DataFrame):
        marks = inline_rows(spark, marks)
    return log_tap(
        lookup_replace(marks, build_word_lookup(), "mark"), DECODED_LOG_TEMPLATE, "word"
    )
