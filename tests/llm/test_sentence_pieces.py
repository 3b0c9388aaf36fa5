"""Tests that encoding matches the sentencepiece library for any chunk boundaries and that decoding restores the text."""

import os
import random
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from markroute.llm.queries import sentence_piece_ids
from markroute.llm.sentence_pieces import (
    SentencePieceModel,
    find_best_path,
    decode_ids,
    encode_documents,
    max_plus,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import to_multiset

FRAGMENTS = [
    "inter",
    "nation",
    "al",
    "e",
    " ",
    "     ",
    "====",
    "-",
    "\n",
    ";\r",
    "漢",
    "😀",
    "é",
    "<s>",
    "<0x41>",
    ".",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def model(library):
    return SentencePieceModel(library.serialized_model_proto())


@pytest.mark.parametrize("chunk_chars", [61, 2**14])
def test_edge_cases_match_sentencepiece_and_round_trip(spark, library, chunk_chars):
    rng = random.Random(0)
    rows = [
        *make_edge_case_documents(),
        (20, " " * 1000),
        *((100 + n, "".join(rng.choices(FRAGMENTS, k=n))) for n in range(120)),
    ]
    encoded = encode_documents(
        with_clashing_columns(create_documents_df(spark, rows)), chunk_chars=chunk_chars
    )
    actual = encoded.select("doc_id", "ids", decode_ids(F.col("ids"))).collect()
    expected = (
        (doc_id, tuple(library.encode(text or "")), text or "") for doc_id, text in rows
    )
    assert to_multiset(
        (doc_id, tuple(ids), text) for doc_id, ids, text in actual
    ) == to_multiset(expected)


def test_query_encodes_stored_documents(spark, library, data_dir):
    actual = sentence_piece_ids(spark, data_dir).toArrow().to_pylist()
    expected = {
        doc_id: library.encode(text)
        for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text")
    }
    assert {row["doc_id"]: row["ids"] for row in actual} == expected
    assert all(row["round_trip"] for row in actual) and any(
        row["n_chunks"] > 1 for row in actual
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "▁"]), min_size=20, max_size=120),
    st.integers(32, 50),
)
def test_best_path_splits_only_at_token_boundaries(
    library, model, fragments, chunk_chars
):
    text = " " + "".join(fragments)
    chunk_bounds = [*range(0, len(text), chunk_chars), len(text)]
    matrices = []
    for start, end in pairwise(chunk_bounds):
        context_start = max(0, start - model.longest)
        matrices.append(
            model.transfer_matrix(
                text[context_start : end + model.longest],
                start - context_start,
                end - context_start,
            )
        )
    token_bounds = [
        boundary + offset
        for boundary, (_, offset) in zip(
            chunk_bounds, find_best_path(matrices), strict=True
        )
    ]
    assert sum(
        model.encode([text[a:b] for a, b in pairwise(token_bounds)]), []
    ) == library.encode(text[1:])


MATRICES = st.dictionaries(
    st.tuples(st.integers(0, 2), st.integers(0, 2)), st.integers(-9, 9)
)


@given(MATRICES, MATRICES, MATRICES)
def test_max_plus_product_is_associative(a, b, c):
    assert max_plus(max_plus(a, b), c) == max_plus(a, max_plus(b, c))


def test_decoding_control_unknown_and_invalid_byte_tokens_matches_sentencepiece(
    spark, library
):
    id_lists = [
        [1, *library.encode("a b"), 2],
        [*library.encode("a"), 0],
        [library.piece_to_id("<0xFF>")],
        [],
        None,
    ]
    decoded = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).select(decode_ids(F.col("ids")))
    assert to_multiset(decoded) == to_multiset(
        library.decode(ids) if ids else "" for ids in id_lists
    )


def test_verify_flags_round_trip_failures(spark):
    rows = [(1, "a b"), (2, "a▁b"), (3, "a b" * 50), (4, "a▁b" * 50), (5, None)]
    verified = encode_documents(
        create_documents_df(spark, rows), chunk_chars=40, verify=True
    ).select("doc_id", "round_trip")
    assert dict(verified.collect()) == {1: True, 2: False, 3: True, 4: False, 5: True}


def test_handles_empty_input_and_rejects_undersized_chunks(spark):
    assert encode_documents(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two pieces"):
        encode_documents(create_documents_df(spark, []), chunk_chars=8)
