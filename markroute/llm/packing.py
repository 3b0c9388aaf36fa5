"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed the capacity.

Pieces longer than a third of the capacity are paired by greedy matching, and shorter ones are placed by best-fit
decreasing. Pieces of equal length are interchangeable, so packing is planned on a length histogram, whose size
depends only on the capacity. This gives one global plan for the corpus, and each piece is assigned a slot by rank.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from markroute.llm.arrays import (
    to_binary_array,
    concat_ranges,
    counts_to_offsets,
    to_utf8_buffers,
)
from markroute.llm.documents import select_keyed_texts, settle
from markroute.llm.tokenizing import (
    EncodedBatches,
    encode_by_words,
    encode_full_texts,
    read_vocabulary,
    find_word_breaks,
)
from markroute.session import get_shuffle_partitions

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"


class PackingPattern(NamedTuple):
    """``count`` sequences sharing the same free space (``gap``) and the same ``runs`` of (length, piece count)."""

    gap: int
    runs: tuple[tuple[int, int], ...]
    count: int


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Only a document's first piece can be shorter than ``capacity``.
    A null or empty text yields only ``end_id``, and long texts are not truncated. Duplicate rows and rows with
    a null id are included. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    vocabulary = read_vocabulary(tokenizer_path, "byte_bpe_50k.json")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids in encode_batches(
            batches, Tokenizer.from_buffer(vocabulary)
        ):
            yield _split_into_pieces(batch["doc_id"], token_ids, capacity, end_id)

    return (
        select_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(tokenize_partition, _PIECE_SCHEMA)
    )


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    Existing columns with those two names are replaced; all others pass through. Sequences are numbered from 0
    and filled contiguously. Ties in length are broken deterministically from the ids. Raises ``ValueError`` if
    a length is not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    # Full-length pieces may dominate the corpus, so salt the ranking window to avoid skew.
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(get_shuffle_partitions(spark)))
    materialized = settle(pieces.drop("sequence_id", "offset"), "pieces")
    counts = settle(
        materialized.groupBy("length", salt.alias("share")).count(), "piece-counts"
    )
    histogram = dict(counts.groupBy("length").sum("count").take(capacity + 1))
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"Pieces must have 1 to {capacity} tokens.")

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - F.col("count")
    local_rank = (
        F.row_number().over(
            Window.partitionBy("length", "share").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked = (
        materialized.select("length", salt.alias("share"), F.struct("*").alias("row"))
        .join(counts.withColumn("earlier", rank_offset), ["length", "share"])
        .withColumn("rank", F.col("earlier") + local_rank)
    )
    # Safe to broadcast: there are at most three patterns per length, regardless of corpus size.
    slots = spark.createDataFrame(
        list(_iter_slots(plan_sequences(histogram, capacity))), _SLOT_SCHEMA
    )
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' ``doc_ids``, ``lengths`` and concatenated ``ids``, in order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return packed.groupBy("sequence_id").agg(
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Compute packing patterns from a length histogram. Equivalent to packing the pieces one at a time."""
    patterns = sorted(
        _pair_large_pieces(
            {n: count for n, count in histogram.items() if 3 * n > capacity}, capacity
        )
    )
    for length in sorted((n for n in histogram if 3 * n <= capacity), reverse=True):
        remaining = histogram[length]
        while remaining:
            best_fit_index = bisect_left(patterns, (length,))
            is_new = best_fit_index == len(patterns)
            gap, runs, count = (
                PackingPattern(capacity, (), remaining)
                if is_new
                else patterns.pop(best_fit_index)
            )
            # Once a sequence takes a piece of this length, it remains the best fit until it runs out of room.
            per_sequence = min(gap // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            insort(
                patterns,
                PackingPattern(
                    gap - per_sequence * length,
                    (*runs, (length, per_sequence)),
                    n_filled,
                ),
            )
            if n_filled < count and not is_new:
                insort(patterns, PackingPattern(gap, runs, count - n_filled))
            remaining -= per_sequence * n_filled
    return patterns


def _pair_large_pieces(
    remaining: dict[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Greedily pair the longest piece with the longest other piece that fits, if any. Three large pieces never fit."""
    while lengths := sorted(length for length, count in remaining.items() if count):
        longest = lengths[-1]
        candidates = lengths if remaining[longest] > 1 else lengths[:-1]
        feasible = candidates[: bisect_right(candidates, capacity - longest)]
        pair = Counter([longest, *feasible[-1:]])
        count = min(
            remaining[length] // per_sequence for length, per_sequence in pair.items()
        )
        for length, per_sequence in pair.items():
            remaining[length] -= per_sequence * count
        yield PackingPattern(
            capacity - sum(pair.elements()), tuple(pair.items()), count
        )


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_SCHEMA`` row for each run of each pattern, with the range of piece ranks assigned to it."""
    next_rank, sequence_id = Counter(), 0
    for _, runs, count in patterns:
        offset = 0
        for length, per_sequence in runs:
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * count, sequence_id, per_sequence, offset
            next_rank[length] += per_sequence * count
            offset += per_sequence * length
        sequence_id += count


def encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer
) -> EncodedBatches:
    """Encode word by word for a plain byte-level tokenizer, which yields the same ids; otherwise encode full texts."""
    # Spark already uses every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> list[list[int]]:
        return [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]

    if not _is_plain_byte_level(tokenizer):
        return encode_full_texts(batches, encode_texts)
    # Disable the model's word cache: it would never be hit, and its memory outlives the tokenizer.
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)
    byte_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_words(words: pa.Array) -> pa.ListArray:
        # A few long strings encode faster than many short ones, so keep words joined where no token can span them.
        data, offsets = to_utf8_buffers(words)
        chunk_offsets = offsets[~np.append(find_word_breaks(data), False)[offsets]]
        chunks = (
            to_binary_array(data, chunk_offsets).cast(pa.large_string()).to_pylist()
        )
        (encoding,) = tokenizer.encode_batch_fast(
            [chunks], is_pretokenized=True, add_special_tokens=False
        )
        token_ids = np.array(encoding.ids, np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(counts_to_offsets(byte_lengths[token_ids]), offsets),
            token_ids,
        )

    return encode_by_words(batches, encode_words)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether no token spans a word boundary and every token string has one character per encoded byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    splits_words = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    is_plain_bpe = isinstance(model, BPE) and not (
        model.continuing_subword_prefix or model.end_of_word_suffix
    )
    has_all_bytes = all(
        tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
    )
    has_unsupported_tokens = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or re.search(r"[^!-~]|[,.]", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        splits_words
        and is_plain_bpe
        and has_all_bytes
        and not has_unsupported_tokens
        and not tokenizer.normalizer
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy().astype(np.int64)
    flat_ids = np.insert(token_ids.values.to_numpy().view("<u4"), offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    n_pieces = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    ends = (
        doc_lengths[doc_indices]
        - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(flat_ids, 4 * counts_to_offsets(lengths)).cast(
                pa.binary()
            ),
        }
    )
