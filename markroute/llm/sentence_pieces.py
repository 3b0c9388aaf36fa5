"""SentencePiece encoding and decoding, with large documents distributed across tasks by a max-plus parallel scan.

A large text is split into fixed-length chunks, even mid-word. The state at a boundary is the piece that spans it.

1. Compute a transfer matrix per chunk: the score of each transition from an entry state to an exit state.
2. Multiply each text's matrices in a balanced tree over the (max, +) semiring (up-sweep), then backtrack
   through the tree to find the best state at every boundary (down-sweep).
3. Encode each chunk independently between its two boundary states.

The ids match those of the ``sentencepiece`` library exactly. A sequence of pieces is a text's BPE encoding if and
only if every adjacent pair is the encoding of its own text. A transition therefore gets the score of its pieces if
they re-encode to themselves, and negative infinity otherwise, so the best path is the correct encoding.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from sentencepiece import SentencePieceProcessor

from markroute.llm.arrays import to_binary_array, iter_row_slices, to_utf8_buffers
from markroute.llm.documents import select_keyed_texts, settle
from markroute.llm.expressions import let
from markroute.llm.tokenizing import encode_by_words, read_vocabulary, find_word_breaks

_DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece's whitespace marker, and the text that the unknown piece decodes to.
_BLANK, _UNKNOWN = "▁", " ⁇ "
_IDS_PER_STEP = 2**20

# For the piece that spans a chunk boundary: (characters before the boundary, characters after it).
State = tuple[int, int]
Matrix = dict[tuple[State, State], float]
_TEXT_END: State = (0, 0)
_STATE_TYPE = pa.list_(pa.int32())
_MATRIX_TYPE = pa.list_(
    pa.struct({"entry": _STATE_TYPE, "exit": _STATE_TYPE, "score": pa.float64()})
)

# Matches from the first to the last space that follows a visible character. No piece crosses these word breaks.
_BETWEEN_BREAKS_PATTERN = re.compile(r"(?<=[!-~])(?= ).*(?<=[!-~])(?= )", re.DOTALL)


def encode_documents(
    docs: DataFrame,
    model_path: str | None = None,
    chunk_chars: int = 2**14,
    *,
    verify: bool = False,
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``n_chunks`` and ``ids`` for each input row.

    The model must be a lossless BPE model: byte fallback, no normalisation and no pieces that span words. Texts
    longer than ``chunk_chars`` characters use the parallel scan and the rest are encoded as a single chunk; the ids
    are the same either way. With ``verify``, a ``round_trip`` column reports whether the ids decode to the text.

    A null or empty text yields no token ids. Document ids may be null, duplicate rows are preserved, and other
    columns are ignored.
    """
    model_proto = read_vocabulary(model_path, _DEFAULT_MODEL)
    model = SentencePieceModel(model_proto)
    model.check()
    if chunk_chars < 2 * model.longest:
        raise ValueError(
            f"A chunk must hold two pieces, which is {2 * model.longest} characters."
        )

    # SentencePiece prepends a space (the dummy prefix) so that the first word is tokenized like any other.
    prefixed = F.when(F.col("text") == "", "").otherwise(F.concat(F.lit(" "), "text"))
    texts = (
        select_keyed_texts(docs)
        .withColumn("text_hash", F.xxhash64("text"))
        .withColumn("text", prefixed)
    )
    is_large = F.length("text") > chunk_chars
    unchunked = _encode_segments(
        texts.where(~is_large).select("doc_id", F.lit(1).alias("n_chunks"), "text"),
        model_proto,
        verify,
    )
    chunked = _encode_in_chunks(
        texts.where(is_large), model_proto, chunk_chars, model.longest
    )
    if verify:
        decoded = decode_ids(F.col("ids"), model_path)
        chunked = chunked.withColumn(
            "round_trip", F.xxhash64(decoded) == F.col("text_hash")
        )
    return unchunked.union(chunked.select(unchunked.columns))


def decode_ids(ids: Column, model_path: str | None = None) -> Column:
    """Decode an array of token ids to text. A null array yields an empty string, and invalid UTF-8 becomes U+FFFD.

    This is the inverse of :func:`encode_documents`, except that SentencePiece treats U+2581 as a space.
    """
    piece_bytes = SentencePieceModel(
        read_vocabulary(model_path, _DEFAULT_MODEL)
    ).spellings()

    def decode(id_lists: pa.Array) -> pa.Array:
        batches = (
            _ids_to_bytes(id_lists[rows], piece_bytes)
            for rows in iter_row_slices(id_lists.offsets.to_numpy(), _IDS_PER_STEP)
        )
        texts = (
            [
                text.decode(errors="replace").removeprefix(" ")
                for text in batch.to_pylist()
            ]
            for batch in batches
        )
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    return F.arrow_udf(decode, "string")(ids)


class SentencePieceModel:
    """A SentencePiece model wrapper that can encode arbitrary segments of a text."""

    def __init__(self, model_proto: bytes):
        self.processor = SentencePieceProcessor(model_proto=model_proto)
        pieces = self.processor.id_to_piece(list(range(self.processor.vocab_size())))
        self.names = [piece.replace(_BLANK, " ") for piece in pieces]
        self.known = set(self.names)
        self.longest = max(map(len, self.names))
        self._n_lead = len(self.processor.encode("\n"))

    def check(self) -> None:
        probe = " two  blanks,\ta ligature ﬁ and a private  "
        if (
            self.processor.decode(self.processor.encode(probe)) != probe
            or self._n_lead != 2
        ):
            raise ValueError(
                "The model must have byte fallback and a dummy prefix, and must not normalise text."
            )
        pieces = "\0\0".join(["", *self.names])
        if (
            "\n" in pieces
            or find_word_breaks(np.frombuffer(pieces.encode(), np.uint8)).any()
        ):
            raise ValueError("The model must not have pieces that reach across words.")

    def encode(self, segments: list[str]) -> list[list[int]]:
        # A newline never merges, so prepending one keeps the dummy prefix from affecting the segment.
        encoded = self.processor.encode(
            ["\n" + text for text in segments], num_threads=1
        )
        return [ids[self._n_lead :] for ids in encoded]

    def spellings(self) -> pa.Array:
        def piece_to_bytes(piece_id: int, piece: str) -> bytes:
            if self.processor.is_byte(piece_id):
                return bytes([int(piece[1:-1], 16)])
            if self.processor.is_control(piece_id):
                return b""
            return (_UNKNOWN if self.processor.is_unknown(piece_id) else piece).encode()

        return pa.array(
            [piece_to_bytes(*entry) for entry in enumerate(self.names)],
            pa.large_binary(),
        )

    def transfer_matrix(self, window: str, first_cut: int, last_cut: int) -> Matrix:
        """Return the finite transition scores, up to a constant, for the chunk between two boundaries in ``window``."""
        window = window.replace(_BLANK, " ")
        starts = {start for start, _ in self._pieces_across(window, first_cut)}
        ends = {end for _, end in self._pieces_across(window, last_cut)}
        if middle := _BETWEEN_BREAKS_PATTERN.search(
            window, first_cut + self.longest, last_cut - self.longest
        ):
            # All paths share the middle segment, so the matrix is the outer sum of the head and tail scores.
            heads = [self._path(window, start, middle.start()) for start in starts]
            tails = [self._path(window, middle.end(), end) for end in ends]
            paths = [
                (first, last, a + b)
                for (first, _, a), (_, last, b) in product(heads, tails)
            ]
        else:
            paths = [
                self._path(window, start, end) for start, end in product(starts, ends)
            ]

        def get_state(boundary: int, start: int, end: int) -> State | None:
            if boundary in (0, len(window)):
                return _TEXT_END
            return (
                (boundary - start, end - boundary) if start < boundary <= end else None
            )

        entries = {
            (get_state(first_cut, *first), get_state(last_cut, *last)): score
            for first, last, score in paths
        }
        return {
            states: score for states, score in entries.items() if None not in states
        }

    def _pieces_across(self, window: str, boundary: int) -> list[tuple[int, int]]:
        if boundary in (0, len(window)):
            return [(boundary, boundary)]
        spans = product(
            range(boundary - self.longest, boundary),
            range(boundary, min(boundary + self.longest, len(window) + 1)),
        )
        return [
            (start, end)
            for start, end in spans
            if end - start == 1 or window[start:end] in self.known
        ]

    def _path(
        self, window: str, start: int, end: int
    ) -> tuple[tuple[int, int], tuple[int, int], float]:
        """Encode a segment and return the spans of its first and last pieces, and its total score."""
        ids = self.encode([window[start:end]])[0]
        first_len, last_len = (
            1 if self.processor.is_byte(piece_id) else len(self.names[piece_id])
            for piece_id in (ids[0], ids[-1])
        )
        return (
            (start, start + first_len),
            (end - last_len, end),
            sum(self.processor.get_score(ids)),
        )


def max_plus(left: Matrix, right: Matrix) -> Matrix:
    """Return the associative max-plus product of two sparse matrices. Missing entries are negative infinity."""
    result: Matrix = {}
    for ((entry, left_exit), left_score), ((right_entry, end), right_score) in product(
        left.items(), right.items()
    ):
        if left_exit == right_entry:
            result[entry, end] = max(
                result.get((entry, end), -math.inf), left_score + right_score
            )
    return result


def find_best_path(matrices: list[Matrix]) -> list[State]:
    """Return the best path's state at every chunk boundary, including the start and end of the text."""
    levels = [matrices]
    while len(children := levels[-1]) > 1:
        unpaired = children[len(children) // 2 * 2 :]
        levels.append([*map(max_plus, children[::2], children[1::2]), *unpaired])

    states = [_TEXT_END, _TEXT_END]
    for level in reversed(levels[:-1]):
        child_states = [_TEXT_END]
        for i, (entry, end) in enumerate(pairwise(states)):
            if 2 * i + 1 < len(level):
                left, right = level[2 * i : 2 * i + 2]
                candidates = (
                    mid for start, mid in left if start == entry and (mid, end) in right
                )
                child_states.append(
                    max(
                        (left[entry, mid] + right[mid, end], mid) for mid in candidates
                    )[1]
                )
            child_states.append(end)
        states = child_states
    return states


def _encode_in_chunks(
    texts: DataFrame, model_proto: bytes, chunk_chars: int, context_chars: int
) -> DataFrame:
    def compute_matrices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Long runs of one character produce the most states, but their chunks are identical and cache well.
        get_matrix = lru_cache(64)(SentencePieceModel(model_proto).transfer_matrix)
        for windows in batches:
            matrices = (get_matrix(**window.as_py()) for window in windows)
            yield pa.array(
                [
                    [(*states, score) for states, score in matrix.items()]
                    for matrix in matrices
                ],
                _MATRIX_TYPE,
            )

    def compute_boundary_offsets(matrices_by_text: pa.Array) -> pa.Array:
        def to_matrix(entries: list[dict]) -> Matrix:
            return {
                (tuple(item["entry"]), tuple(item["exit"])): item["score"]
                for item in entries
            }

        paths = (
            find_best_path([to_matrix(entries) for entries in matrices.as_py()])
            for matrices in matrices_by_text
        )
        return pa.array(
            [[after for _, after in path] for path in paths], pa.list_(pa.int32())
        )

    def collect_in_chunk_order(col_name: str) -> Column:
        return F.sort_array(F.collect_list(F.struct("chunk", col_name)))[col_name]

    # This shuffle distributes each text's chunks across the cluster and deduplicates chunks from duplicate rows.
    exploded = texts.select(
        "*",
        F.posexplode(_chunk_windows(F.col("text"), chunk_chars, context_chars)).alias(
            "chunk", "part"
        ),
    )
    grouped = exploded.groupBy("row_key", "doc_id", "text_hash", "chunk")
    chunks = settle(
        grouped.agg(F.first("part").alias("part"), F.count("*").alias("n")), "chunks"
    )
    paths = (
        chunks.withColumn(
            "matrix",
            F.arrow_udf(compute_matrices, from_arrow_type(_MATRIX_TYPE))("part"),
        )
        .groupBy("row_key")
        .agg(collect_in_chunk_order("matrix").alias("matrices"))
        .select(
            "row_key",
            F.arrow_udf(compute_boundary_offsets, "array<int>")("matrices").alias(
                "overhangs"
            ),
        )
        .select("*", F.posexplode("overhangs").alias("chunk", "given"))
        .select(
            "row_key",
            "chunk",
            "given",
            F.get("overhangs", F.col("chunk") + 1).alias("taken"),
        )
    )
    # A piece that spans a boundary belongs to the chunk in which it starts.
    start = F.expr("part.first_cut + given")
    end = F.expr("part.last_cut + taken")
    segment_text = F.substring("part.window", start + 1, end - start)
    segments = (
        chunks.join(paths, ["row_key", "chunk"])
        .withColumn("text", segment_text)
        .drop("part", "given", "taken")
    )
    return (
        _encode_segments(segments, model_proto)
        .groupBy("row_key", "doc_id", "text_hash", "n")
        .agg(
            F.count("*").cast("int").alias("n_chunks"),
            F.flatten(collect_in_chunk_order("ids")).alias("ids"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "n")))
        .select("doc_id", "text_hash", "n_chunks", "ids")
    )


def _chunk_windows(text: Column, chunk_chars: int, context_chars: int) -> Column:
    """Return each chunk's ``window``, with ``context_chars`` of overlap on both sides, and its offsets within it."""

    def add_context(chunks: Column) -> Column:
        def build_window(chunk: Column, index: Column) -> Column:
            before = F.right(
                F.coalesce(F.get(chunks, index - 1), F.lit("")), F.lit(context_chars)
            )
            after = F.left(
                F.coalesce(F.get(chunks, index + 1), F.lit("")), F.lit(context_chars)
            )
            first_cut = F.when(index > 0, context_chars).otherwise(0)
            return F.struct(
                F.concat(before, chunk, after).alias("window"),
                first_cut.alias("first_cut"),
                (first_cut + F.length(chunk)).alias("last_cut"),
            )

        return F.transform(chunks, build_window)

    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0), add_context
    )


def _encode_segments(
    segments: DataFrame, model_proto: bytes, verify: bool = False
) -> DataFrame:
    """Replace ``text``, a segment that starts and ends on piece boundaries, with its token ``ids``.

    Verifying in the same pass avoids a second Python worker and a second copy of the ids in each task.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceModel(model_proto)
        piece_bytes = model.spellings() if verify else None
        for block, ids in encode_by_words(
            batches, lambda words: model.encode(words.to_pylist())
        ):
            encoded = block.drop_columns("text").append_column("ids", ids)
            if verify:
                matches_input = pc.equal(
                    _ids_to_bytes(ids, piece_bytes),
                    block["text"].cast(pa.large_binary()),
                )
                encoded = encoded.append_column("round_trip", matches_input)
            yield encoded

    added_ddl = "ids array<int>, round_trip boolean" if verify else "ids array<int>"
    return segments.mapInArrow(
        encode_batches, f"{segments.drop('text').schema.toDDL()}, {added_ddl}"
    )


def _ids_to_bytes(id_lists: pa.ListArray, piece_bytes: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes."""
    data, byte_offsets = to_utf8_buffers(piece_bytes.take(id_lists.flatten()))
    list_offsets = id_lists.offsets.to_numpy()
    return to_binary_array(data, byte_offsets[list_offsets - list_offsets[0]])
