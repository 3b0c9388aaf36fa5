"""Exact duplicate detection using a cuckoo filter index of text digests.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single space. The
filters have no false negatives, so a miss means the digest is new. Only hits are grouped by digest and compared
on their full content, so neither false positives nor digest collisions can produce an incorrect group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markroute.llm.cuckoo import CuckooIndex
from markroute.llm.documents import (
    select_rows_by_key,
    select_keyed_texts,
    settle,
    normalize_whitespace,
)
from markroute.operators.joins import join_salted


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    ``keep_id`` is the smallest ID in the duplicate group, and that document is marked ``kept``. Null text is
    treated as empty, and long texts are compared in full. Repeated rows each count towards the group size and get
    identical results. ``keep_id`` is null only if every ID in the group is null. Other columns are ignored.
    """
    digests, _, candidates = _find_duplicate_candidates(select_keyed_texts(docs))
    groups = _group_by_content(candidates).select(
        F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size"
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return join_salted(digests, settle(groups, "copies"), ["text_sha256"]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one full row per :func:`find_exact_duplicates` group, even when IDs tie or rows repeat."""
    digests, hits, candidates = _find_duplicate_candidates(select_keyed_texts(docs))
    first_row_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key"))["row_key"]
    canonical_keys = (
        candidates.groupBy("digest", "content")
        .agg(first_row_key.alias("row_key"))
        .select("row_key")
    )
    non_candidate_keys = join_salted(digests, hits, ["digest"], "left_anti").select(
        "row_key"
    )
    return select_rows_by_key(
        docs, settle(non_candidate_keys.union(canonical_keys), "survivors")
    )


def text_digests(docs: DataFrame) -> DataFrame:
    """Return each document's ``digest``, for insertion into or deletion from a :class:`CuckooIndex`."""
    return _with_digests(select_keyed_texts(docs)).select("digest")


def find_indexed_duplicates(
    new_docs: DataFrame, existing_docs: DataFrame, index: CuckooIndex
) -> DataFrame:
    """Return the ``doc_id`` of each new document that duplicates an existing one, and the smallest matching ``keep_id``.

    ``index`` holds the digests of ``existing_docs``. Texts whose digests were deleted from it no longer match.
    """
    hits = settle(index.probe(text_digests(new_docs)), "hits")
    new_hits, existing_hits = (
        join_salted(
            _with_digests(select_keyed_texts(docs)), hits, ["digest"], "left_semi"
        )
        for docs in (new_docs, existing_docs)
    )
    return join_salted(
        new_hits, _group_by_content(existing_hits), ["digest", "content"], "inner"
    ).select("doc_id", "keep_id")


def _short_digest(sha256: Column) -> Column:
    return F.conv(F.left(sha256, F.lit(16)), 16, -10).cast("bigint")


def _with_digests(texts: DataFrame) -> DataFrame:
    hashed = texts.withColumn(
        "content", normalize_whitespace(F.col("text"))
    ).withColumn("text_sha256", F.sha2("content", 256))
    return hashed.withColumn("digest", _short_digest(F.col("text_sha256"))).drop("text")


def _group_by_content(candidates: DataFrame) -> DataFrame:
    """Group candidates by content. With map-side aggregation, a hot key is shuffled only once per task."""
    return candidates.groupBy("digest", "content").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )


def _find_duplicate_candidates(
    texts: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Index all texts and return the per-row digests, the filter hits, and the candidate rows with their ``content``."""
    digests = settle(_with_digests(texts).drop("content"), "digests")
    _, hits = CuckooIndex.empty(texts.sparkSession).insert(digests)
    candidate_keys = (
        join_salted(digests, hits, ["digest"], "left_semi")
        .select("row_key", "digest")
        .distinct()
    )
    candidates = join_salted(texts, candidate_keys, ["row_key"], "inner")
    return (
        digests,
        hits,
        candidates.withColumn("content", normalize_whitespace(F.col("text"))),
    )
