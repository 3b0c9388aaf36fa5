"""Shared helpers for corpus operators: reading text, keying rows and joining results back to documents.

A document DataFrame has an integer ``doc_id`` and a string ``text``. Null text is treated as empty. IDs may be
null or duplicated, so operators identify rows by the combination of ID and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markroute.functions.names import unique_column_name
from markroute.operators.joins import join_salted
from markroute.session import session_settings
from markroute.storage import materialize

# List the characters individually: Java's regex engine checks them in one step, but needs a step per range.
WORD = r"[^\x20\t\n\x0B\f\r]+"

# Matches any whitespace run other than a single space. Skipping single spaces makes replacement much cheaper.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace, including leading and trailing runs, to a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def row_key() -> Column:
    """Return a non-null key that identifies a row by its ID and a hash of its text."""
    return F.concat_ws(":", F.col("doc_id"), F.xxhash64(text_or_empty()))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``row_key``, ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(
        row_key().alias("row_key"),
        F.col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
    )


def attach(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Join ``results`` (at most one row per ``row_key``) onto ``docs``, overwriting columns with the same name."""
    join_key = unique_column_name("row_key", docs, results)
    results = results.withColumnRenamed("row_key", join_key)
    keyed_docs = docs.withColumn(join_key, row_key()).drop(
        *(name for name in results.columns if name != join_key)
    )
    return join_salted(keyed_docs, results, [join_key]).drop(join_key)


def select_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``row_key`` in ``keys_df``."""
    join_key = unique_column_name("row_key", docs)
    distinct_docs = docs.withColumn(join_key, row_key()).dropDuplicates([join_key])
    return distinct_docs.join(
        keys_df.select(F.col("row_key").alias(join_key)), join_key, "left_semi"
    ).drop(join_key)


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and clean up the shuffle files used to compute it."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, purpose)
