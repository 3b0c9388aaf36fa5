"""Substring deduplication: remove passages repeated in a corpus, using Rabin-Karp hashes of sliding word windows.

1. Each task hashes the windows of a block of documents. Duplicates within the block are resolved map-side,
   so a block emits each hash once, however frequent the passage.
2. Spark shuffles the hashes into buckets by their window's anchor, the minimum hash of its n-grams (a minimizer;
   Roberts et al., 2004). Identical windows share an anchor, as do most adjacent ones, so each row carries a run
   of windows regardless of the bucket count. Windows with a hot anchor are bucketed individually to avoid skew.
3. Duplicates are found in each bucket, and each document's repeated windows are merged into maximal intervals.

Two windows are treated as equal if they match on a 64-bit hash and on an independent hash that selects their bucket.
Buckets have a fixed size, so the false positive probability per window is about 1e-13 for any corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from markroute.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    mix64,
    rabin_karp,
    concat_ranges,
    releasing,
    sliding_minima,
    iter_text_blocks,
    to_utf8_buffers,
)
from markroute.llm.documents import attach, select_keyed_texts, settle
from markroute.llm.expressions import with_struct_fields
from markroute.session import get_shuffle_partitions

_BLOCK_BYTES = 2 * 2**20
# Input text per bucket: about a million windows, or four million if every word is a single letter.
_BUCKET_BYTES = 8 * 2**20
_MIN_BUCKETS_PER_PARTITION = 4
_WINDOW_BASE = 0xD1342543DE82EF95
_BUCKET_BASE = 0xAF251AF3B0F025B5

# At this sampling rate, an anchor that reaches the hot threshold would fill about a fifth of a bucket by itself.
_SAMPLED_BYTES_PER_BUCKET = 2**14
_SAMPLES_PER_HOT_ANCHOR = 32
_MAX_HOT_ANCHORS = 2**20

# A run is a sequence of consecutive windows in one text, beginning at word index ``start``.
_RUN_SCHEMA = pa.schema(
    {"row_key": pa.string(), "start": pa.int64(), "n_windows": pa.int64()}
)
_BUCKETED_RUN_SCHEMA = pa.schema(
    [*_RUN_SCHEMA, ("bucket", pa.int64()), ("hashes", pa.binary())]
)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the input.

    All occurrences are removed, including repeats within a document. Words are compared exactly, ignoring the
    whitespace between them. Returns every row with its remaining ``text``, plus ``removed_spans`` (maximal
    intervals of word indices, ``end`` exclusive) and ``n_removed``, replacing any columns with those names.

    Texts with no repeated sequence, including null, empty and short texts, are unchanged. Duplicate rows count as
    repeats of each other, so all copies lose their words. Ids do not affect the result and may be null. Texts are
    processed whole, regardless of length.
    """
    if window < 1:
        raise ValueError("A window must hold at least one word.")
    buckets = build_window_runs(docs, window).groupBy("bucket")
    repeated_runs = buckets.applyInArrow(
        lambda runs: _find_repeated_runs(runs), from_arrow_schema(_RUN_SCHEMA)
    )
    docs_with_spans = attach(
        docs, settle(_merge_spans(repeated_runs, window), "repeated-spans")
    )

    spans = F.col("removed_spans")
    has_spans = F.col("removed_spans").isNotNull()
    # Only texts with spans to remove are sent to the Python worker.
    cleaned_text = F.arrow_udf(_remove_spans, "string")(
        F.when(has_spans, F.col("text")).otherwise(""), spans
    )
    n_removed = F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    results = F.struct(
        F.when(has_spans, cleaned_text).otherwise(F.col("text")).alias("text"),
        F.coalesce(spans, F.array()).alias("removed_spans"),
        F.zeroifnull(n_removed).alias("n_removed"),
    )
    return with_struct_fields(docs_with_spans, results)


def build_window_runs(docs: DataFrame, window: int) -> DataFrame:
    """Group all windows into runs, each with its shuffle ``bucket`` and its packed 64-bit ``hashes``.

    A run without hashes is already a known duplicate and passes through its bucket unchanged.
    """
    texts = select_keyed_texts(docs).select("row_key", "text")
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    min_buckets = _MIN_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        texts.sparkSession
    )
    n_buckets = max(min_buckets, math.ceil(total_bytes / _BUCKET_BYTES))
    hot_anchors = _find_hot_anchors(
        texts.sample(
            min(1.0, n_buckets * _SAMPLED_BYTES_PER_BUCKET / total_bytes), seed=0
        ),
        window,
    )

    def emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            yield from _bucket_windows(block, window, n_buckets, hot_anchors)

    # Sort so that a retried task builds the same blocks as its first attempt.
    runs = texts.sortWithinPartitions("row_key").mapInArrow(
        emit_runs, from_arrow_schema(_BUCKETED_RUN_SCHEMA)
    )
    fallback_bucket = F.pmod(
        F.xxhash64(F.spark_partition_id(), "row_key"), F.lit(n_buckets)
    )
    return runs.withColumn("bucket", F.coalesce("bucket", fallback_bucket))


class _Windows:
    """Sliding word windows over a batch of texts. Window ``i`` begins at word ``starts[i]`` of text ``owners[i]``."""

    def __init__(self, texts: pa.Array, width: int):
        words = TokenizedTexts(texts)
        counts = np.maximum(words.counts - width + 1, 0)
        self._width = width
        self._word_hashes = words.hashes()
        self._places = concat_ranges(words.firsts[:-1], counts)
        self.owners = np.repeat(np.arange(len(counts)), counts)
        self.starts = self._places - words.firsts[self.owners]

    def hashes(self, base: int) -> np.ndarray:
        return rabin_karp(self._word_hashes, self._places, self._width, base)

    def anchors(self) -> np.ndarray:
        # N-grams a quarter of the window long rarely repeat by chance, but still produce long runs.
        ngram_size = math.ceil(self._width / 4)
        positions = np.arange(len(self._word_hashes) - ngram_size + 1)
        ngram_hashes = mix64(
            rabin_karp(self._word_hashes, positions, ngram_size, _BUCKET_BASE)
        )
        return sliding_minima(ngram_hashes, self._width - ngram_size + 1)[self._places]


def _find_hot_anchors(sample: DataFrame, window: int) -> np.ndarray:
    """Return the anchors that are frequent in the sample. They affect only partitioning, never the result."""

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            windows = _Windows(block["text"], window)
            anchors = windows.anchors()
            run_starts, _ = _split_into_runs(
                np.arange(len(anchors)), windows.owners, anchors
            )
            yield pa.record_batch({"anchor": anchors[run_starts].view(np.int64)})

    counts = (
        sample.select("text")
        .mapInArrow(emit_anchors, "anchor bigint")
        .groupBy("anchor")
        .count()
    )
    top_anchors = (
        counts.where(F.col("count") >= _SAMPLES_PER_HOT_ANCHOR)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_ANCHORS)
    )
    return np.array([row.anchor for row in top_anchors], np.int64).view(np.uint64)


def _split_into_runs(
    indices: np.ndarray, *labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted indices at every gap or label change. Returns each run's first index and the run offsets."""
    is_boundary = np.ones(len(indices) + 1, bool)
    is_boundary[1:-1] = np.diff(indices) > 1
    for label in labels:
        is_boundary[1:-1] |= np.diff(label[indices]) != 0
    return indices[is_boundary[:-1]], np.flatnonzero(is_boundary)


def _find_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of each hash's first occurrence, and of all occurrences of duplicated hashes."""
    order = np.argsort(hashes)
    same_as_prev = np.zeros(len(hashes) + 1, bool)
    same_as_prev[1:-1] = np.diff(hashes[order]) == 0
    first_indices = np.minimum.reduceat(order, np.flatnonzero(~same_as_prev[:-1]))
    return np.sort(first_indices), np.sort(order[same_as_prev[:-1] | same_as_prev[1:]])


def _bucket_windows(
    block: pa.RecordBatch, window: int, n_buckets: int, hot_anchors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    windows = _Windows(block["text"], window)
    hashes = windows.hashes(_WINDOW_BASE)
    keys = windows.anchors()
    if (
        is_hot := pc.is_in(keys, pa.array(hot_anchors)).to_numpy(zero_copy_only=False)
    ).any():
        keys = np.where(is_hot, windows.hashes(_BUCKET_BASE), keys)
    buckets = mix64(keys) % n_buckets
    distinct_indices, duplicate_indices = _find_duplicate_hashes(hashes)

    def build_batch(
        run_starts: np.ndarray,
        run_offsets: np.ndarray,
        bucket: pa.Array,
        packed: pa.Array,
    ) -> pa.RecordBatch:
        columns = [
            block["row_key"].take(windows.owners[run_starts]),
            windows.starts[run_starts],
            np.diff(run_offsets),
            bucket,
            packed,
        ]
        return pa.record_batch(columns, _BUCKETED_RUN_SCHEMA.names).cast(
            _BUCKETED_RUN_SCHEMA
        )

    run_starts, run_offsets = _split_into_runs(duplicate_indices, windows.owners)
    yield build_batch(
        run_starts,
        run_offsets,
        pa.nulls(len(run_starts)),
        pa.repeat(b"", len(run_starts)),
    )
    run_starts, run_offsets = _split_into_runs(
        distinct_indices, windows.owners, buckets
    )
    yield build_batch(
        run_starts,
        run_offsets,
        pa.array(buckets[run_starts]),
        to_binary_array(hashes[distinct_indices], 8 * run_offsets),
    )


@releasing
def _find_repeated_runs(runs: pa.Table) -> pa.Table:
    """Return the sub-runs whose hashes also occur in another block, plus the runs already flagged map-side."""
    packed, offsets = to_utf8_buffers(runs["hashes"].combine_chunks())
    counts = np.diff(offsets) // 8
    row_indices = np.repeat(np.arange(len(counts)), counts)
    word_starts = concat_ranges(runs["start"].to_numpy(), counts)
    _, duplicate_indices = _find_duplicate_hashes(packed.view(np.uint64))
    run_starts, run_offsets = _split_into_runs(duplicate_indices, row_indices)
    repeated_runs = pa.table(
        [
            runs["row_key"].take(row_indices[run_starts]),
            word_starts[run_starts],
            np.diff(run_offsets),
        ],
        _RUN_SCHEMA,
    )
    return pa.concat_tables(
        [
            repeated_runs,
            runs.select(_RUN_SCHEMA.names).filter(counts == 0).cast(_RUN_SCHEMA),
        ]
    )


def _merge_spans(runs: DataFrame, window: int) -> DataFrame:
    """Merge the overlapping or adjacent word intervals of each text's runs into ``removed_spans``.

    With starts and ends sorted independently, a gap occurs exactly where an end precedes the next start.
    """
    span = F.struct(
        "start", (F.col("start") + F.col("n_windows") + window - 1).alias("end")
    )
    starts, ends = (
        F.sort_array(F.collect_set(span)[bound]) for bound in ("start", "end")
    )
    bounds = runs.groupBy("row_key").agg(starts.alias("starts"), ends.alias("ends"))
    merged_starts = F.filter(
        "starts", lambda start, i: F.coalesce(F.get("ends", i - 1) < start, F.lit(True))
    )
    merged_ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    return bounds.select(
        "row_key",
        F.arrays_zip(merged_starts.alias("start"), merged_ends.alias("end")).alias(
            "removed_spans"
        ),
    )


@releasing
def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the given word spans from each text, along with each span's trailing whitespace."""
    cleaned_texts = [None] * len(texts)
    for row in np.flatnonzero(spans.is_valid()):
        words = TokenizedTexts(texts[row : row + 1])
        starts = np.append(words.starts, len(words.data))
        offsets = [
            0,
            *(
                starts[span[bound]]
                for span in spans[row].as_py()
                for bound in ("start", "end")
            ),
            len(words.data),
        ]
        cleaned_texts[row] = b"".join(
            words.data[start:end].tobytes()
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        )
    return pa.array(cleaned_texts, pa.binary()).view(pa.string())
