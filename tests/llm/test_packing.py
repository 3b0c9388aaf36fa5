"""Tests for sequence packing against whole-document tokenization and sequential bin packing."""

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from markroute.llm.packing import (
    assemble_sequences,
    encode_batches,
    pack_pieces,
    plan_sequences,
    tokenize_into_pieces,
)
from markroute.llm.queries import packed_pieces
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, create_df


def get_tokenizer_path(filename="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def collect_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(piece.length for piece in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


def pack_sequentially(lengths, capacity):
    large_lengths = sorted((n for n in lengths if 3 * n > capacity), reverse=True)
    bin_loads = []
    while large_lengths:
        bin_loads.append(large_lengths.pop(0))
        if paired_length := next(
            (n for n in large_lengths if bin_loads[-1] + n <= capacity), None
        ):
            large_lengths.remove(paired_length)
            bin_loads[-1] += paired_length
    for n in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if best_fit_load := max(
            (load for load in bin_loads if load + n <= capacity), default=0
        ):
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + n)
    return bin_loads


def test_splits_packs_and_assembles_edge_cases(spark, tokenizer):
    packed = pack_pieces(
        tokenize_into_pieces(
            with_clashing_columns(
                create_documents_df(spark, make_edge_case_documents())
            ),
            64,
        ),
        64,
    )
    packed_rows = packed.collect()
    actual = (
        (row.doc_id, row.piece, row.start, row.length, bytes(row.ids))
        for row in packed_rows
    )
    assert to_multiset(actual) == to_multiset(
        expected_pieces(tokenizer, make_edge_case_documents(), 64)
    )
    expected = {
        sequence_id: b"".join(piece.ids for piece in pieces)
        for sequence_id, pieces in collect_sequences(packed_rows, 64).items()
    }
    assert (
        dict(assemble_sequences(packed).select("sequence_id", "ids").collect())
        == expected
    )


def test_query_sequence_count_is_near_optimal(spark, tokenizer, data_dir):
    packed_rows = packed_pieces(spark, data_dir).collect()
    expected = expected_pieces(
        tokenizer, read_stored_rows(data_dir, "documents", "doc_id", "text"), 1024
    )
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert len(collect_sequences(packed_rows, 1024)) <= 1.02 * math.ceil(
        sum(row.length for row in packed_rows) / 1024
    )


def test_normalizing_tokenizer_encodes_whole_documents(spark):
    path = get_tokenizer_path("word_bpe_49k.json")
    rows = [(1, "Some words, in Capitals.\nAnd more"), (2, None)]
    pieces = tokenize_into_pieces(
        create_documents_df(spark, rows), 4, tokenizer_path=path
    )
    assert to_multiset(pieces) == to_multiset(
        expected_pieces(Tokenizer.from_file(path), rows, 4)
    )


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id bigint, piece int, length bigint, share string, rank string, offset string"
    pieces = create_df(spark, [(1, 0, 5, "a", "b", "c")], schema)
    assert to_multiset(pack_pieces(pieces, 8)) == {(1, 0, 5, "a", "b", 0, 0): 1}
    with pytest.raises(ValueError, match="1 to 4 tokens"):
        pack_pieces(pieces, 4)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(tokenize_into_pieces(create_documents_df(spark, []))).collect()
        == []
    )


@given(st.lists(st.integers(1, 24), max_size=80))
def test_histogram_plan_matches_sequential_packing(lengths):
    patterns = plan_sequences(Counter(lengths), 24)
    assert to_multiset(
        n
        for _, runs, count in patterns
        for n, repeats in runs
        for _ in range(repeats * count)
    ) == to_multiset(lengths)
    assert to_multiset(
        24 - pattern.gap for pattern in patterns for _ in range(pattern.count)
    ) == to_multiset(pack_sequentially(lengths, 24))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*"as'.,1 \n\té\xa0\x85　", "<|endoftext|>"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_tokenization_matches_whole_document_tokenization(tokenizer, texts):
    ((_, token_ids),) = encode_batches([pa.record_batch({"text": texts})], tokenizer)
    assert token_ids.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
