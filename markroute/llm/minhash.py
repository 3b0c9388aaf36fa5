"""Shingling, MinHash signatures, and task-local comparison of documents within a size-bounded tile."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markroute.llm.arrays import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    mix64,
    rabin_karp,
    concat_ranges,
    releasing,
    counts_to_offsets,
    iter_text_blocks,
)

SKETCH_SCHEMA = "row_key string, doc_id bigint, n_shingles bigint, set_digest binary, signature array<bigint>"
EDGE_SCHEMA = "node bigint, root bigint"

_BLOCK_BYTES = 2**20
_SHINGLE_BASE = 0xD1342543DE82EF95
# Sized so that a batch's hashes under all permutations fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``threshold``. ``miss_chance`` bounds the false negative probability for a pair exactly at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )
        if self.min_collisions < 1:
            raise ValueError(
                "So low a threshold needs more coordinates or a higher miss_chance."
            )

    @property
    def min_collisions(self) -> int:
        """Required number of matching coordinates: the ``miss_chance`` binomial quantile for a pair at the threshold."""
        n, p = self.coordinates, self.threshold
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_chance for probability in cdf)

    @property
    def prefix_length(self) -> int:
        """Prefix length at which signatures with ``min_collisions`` matches must overlap, under any global posting order."""
        return self.coordinates - self.min_collisions + 1

    def is_reached(
        self, intersection_size: np.ndarray | Column, union_size: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether the Jaccard similarity meets the threshold, using exact integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one but fewer than ``shingle_words`` words produces a single shingle.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.firsts[:-1], counts)
    hashes = mix64(
        rabin_karp(words.hashes(), starts, np.repeat(widths, counts), _SHINGLE_BASE)
    )
    shingle_sets = []
    for shingles in np.split(hashes, np.cumsum(counts)[:-1]):
        shingles.sort()
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets


def explode_shingles(df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Explode ``text`` into one row per distinct ``shingle`` and drop the ``text`` column."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            shingle_sets = [
                shingles.view(np.int64)
                for shingles in compute_shingle_sets(
                    block["text"], similarity.shingle_words
                )
            ]
            yield block.drop_columns("text").append_column(
                "shingle", pa.array(shingle_sets, pa.list_(pa.int64()))
            )

    shingled_df = df.mapInArrow(
        shingle_batches, f"{df.drop('text').schema.toDDL()}, shingle array<bigint>"
    )
    return shingled_df.withColumn("shingle", F.explode("shingle"))


def compute_signatures(
    shingle_sets: list[np.ndarray], n_permutations: int
) -> np.ndarray:
    """Return one MinHash signature per set: the minimum hash under each permutation, with its index in the low bits."""
    indices = np.arange(n_permutations, dtype=np.uint64)
    multipliers = (mix64((indices + 1) * GOLDEN_RATIO_64) | 1)[:, None]
    min_hashes = np.full(
        (len(shingle_sets), n_permutations), np.iinfo(np.uint64).max, np.uint64
    )
    for row, shingles in zip(min_hashes, shingle_sets, strict=True):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            np.minimum(
                row,
                (multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]).min(
                    axis=1
                ),
                out=row,
            )
    return ((min_hashes << (n_permutations - 1).bit_length()) | indices).view(np.int64)


def compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        shingle_sets = compute_shingle_sets(block["text"], similarity.shingle_words)
        yield pa.record_batch(
            {
                "row_key": block["row_key"],
                "doc_id": block["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "set_digest": [
                    hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
                ],
                "signature": list(
                    compute_signatures(shingle_sets, similarity.coordinates)
                ),
            }
        )


class TileLinker:
    """Links near duplicates within a tile, emitting a spanning forest instead of every matching pair.

    Each row has ``text``, ``prefix``, ``centrality`` and its current ``component``. Rows flagged ``probes`` are
    compared with later rows flagged ``probed``. Only the short posting lists in a row's prefix are merged. Long
    lists are skipped, because a candidate's membership in them can be checked directly from its signature.
    """

    def __init__(self, similarity: SimilarityConfig):
        self.similarity = similarity
        self.min_collisions = similarity.min_collisions

    @releasing
    def links(self, tile: pa.Table) -> pa.Table:
        # Process the most central document first, so its duplicates are linked without being compared to each other.
        tile = tile.sort_by([("probes", "descending"), ("centrality", "descending")])
        shingle_sets = compute_shingle_sets(
            tile["text"].combine_chunks(), self.similarity.shingle_words
        )
        signatures = compute_signatures(shingle_sets, self.similarity.coordinates)
        prefixes = tile["prefix"].to_pylist()
        posting_lists = _build_posting_lists(prefixes)
        component_ids, initial_labels = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        labels = initial_labels.copy()
        is_pending = tile["probed"].to_numpy().copy()

        for row_index in np.flatnonzero(tile["probes"].to_numpy()):
            is_pending[row_index] = False
            is_unlinked = is_pending & (labels != labels[row_index])
            if not is_unlinked.any():
                continue
            shares_posting = np.zeros(len(shingle_sets), bool)
            shares_posting[
                np.concatenate(
                    [posting_lists[posting] for posting in prefixes[row_index]]
                )
            ] = True
            candidates = np.flatnonzero(is_unlinked & shares_posting)
            collisions = (signatures[candidates] == signatures[row_index]).sum(axis=1)
            matches = self._confirm(
                shingle_sets, row_index, candidates[collisions >= self.min_collisions]
            )
            if len(matches):
                labels_to_merge = labels[np.append(matches, row_index)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()

        roots = np.empty_like(component_ids)
        roots[initial_labels] = component_ids[labels]
        return pa.table({"node": component_ids, "root": roots}).filter(
            component_ids != roots
        )

    def _confirm(
        self, shingle_sets: list[np.ndarray], row_index: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to the set at ``row_index`` meets the threshold."""
        if not len(candidates):
            return candidates
        probe_set = shingle_sets[row_index]
        candidate_sets = [shingle_sets[candidate] for candidate in candidates]
        sizes = np.array([len(candidate_set) for candidate_set in candidate_sets])
        is_shared = pc.is_in(
            np.concatenate(candidate_sets), pa.array(probe_set)
        ).to_numpy(zero_copy_only=False)
        intersection_sizes = np.add.reduceat(
            is_shared, counts_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            self.similarity.is_reached(
                intersection_sizes, len(probe_set) + sizes - intersection_sizes
            )
        ]


def _build_posting_lists(prefixes: list[list[int]]) -> dict[int, np.ndarray]:
    posting_lists = defaultdict(list)
    for row_index, prefix in enumerate(prefixes):
        for posting in prefix:
            posting_lists[posting].append(row_index)
    return {
        posting: np.array(row_indices) for posting, row_indices in posting_lists.items()
    }
