"""Tests for repeated passage removal against brute-force sliding window counts."""

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from markroute.llm.arrays import TokenizedTexts, sliding_minima
from markroute.llm.substrings import remove_repeated_passages, build_window_runs
from markroute.session import session_settings
from tests.llm.corpus import (
    CLASHING_NAMES,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.support import to_multiset


def brute_force(rows, window_size):
    tokenized = [split_words(text) for _, text in rows]
    windows = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for words in tokenized
    ]
    counts = Counter(passage for passages in windows for passage in passages)
    for (doc_id, _), words, passages in zip(rows, tokenized, windows):
        removed_indices = {
            i + offset
            for i, passage in enumerate(passages)
            if counts[passage] > 1
            for offset in range(window_size)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, remaining_words, tuple(
            (run[0], run[-1] + 1) for run in runs
        ), len(removed_indices)


def collect_results(cleaned):
    for row in cleaned.collect():
        yield row.doc_id, tuple(split_words(row.text)), tuple(
            map(tuple, row.removed_spans)
        ), row.n_removed


@pytest.mark.parametrize("window", [1, 3, 35])
def test_edge_case_removals_match_brute_force(spark, window):
    cleaned = remove_repeated_passages(
        with_clashing_columns(create_documents_df(spark, make_edge_case_documents())),
        window,
    )
    assert sorted(cleaned.columns) == sorted(["doc_id", "text", *CLASHING_NAMES])
    assert to_multiset(collect_results(cleaned)) == to_multiset(
        brute_force(make_edge_case_documents(), window)
    )


def test_removes_every_occurrence_of_frequent_passage(spark):
    frequent_passage = generate_text(0, 40)
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {frequent_passage if n % 3 == 0 else ''} {generate_text(1000 + n, n % 7)}",
        )
        for n in range(1, 300)
    ]
    assert to_multiset(
        collect_results(
            remove_repeated_passages(create_documents_df(spark, rows, 7), 35)
        )
    ) == to_multiset(brute_force(rows, 35))


def test_high_bucket_count_does_not_fragment_window_runs(spark):
    docs = create_documents_df(spark, [(n, generate_text(n, 1000)) for n in range(5)])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        run_lengths = [run.n_windows for run in build_window_runs(docs, 35).collect()]
    assert sum(run_lengths) == 5 * (1000 - 34) > 10 * len(run_lengths)


def test_shared_boilerplate_does_not_skew_buckets(spark):
    docs = create_documents_df(
        spark,
        [
            (
                n,
                f"{generate_text(n, 20)} {generate_text(0, 30)} {generate_text(1000 + n, 20)}",
            )
            for n in range(1, 400)
        ],
    )
    bucket_sizes = dict(
        build_window_runs(docs, 35).groupBy("bucket").agg(F.sum("n_windows")).collect()
    ).values()
    assert max(bucket_sizes) < 1.5 * sum(bucket_sizes) / len(bucket_sizes)


def test_removes_many_disjoint_passages_from_long_document(spark):
    rows = [
        (n, " ".join(f"a{i} b{i} c{i} own{n}" for i in range(30_000))) for n in (1, 2)
    ]
    assert to_multiset(
        collect_results(remove_repeated_passages(create_documents_df(spark, rows), 3))
    ) == to_multiset(brute_force(rows, 3))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " Title\n\na b  c\nlast\tline\n"),
        (2, "a b c"),
        (3, " a  b\n"),
        (4, None),
    ]
    cleaned = remove_repeated_passages(create_documents_df(spark, rows), 3).select(
        "doc_id", "text"
    )
    assert dict(cleaned.collect()) == {
        1: " Title\n\nlast\tline\n",
        2: "",
        3: " a  b\n",
        4: None,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é \n\t\x0e\x08", max_size=40), min_size=1))
def test_word_hashes_match_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(pa.array(["cut off", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert list(tokenized.counts) == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(tokenized.hashes(), expected)))
        == len(set(tokenized.hashes()))
        == len(set(expected))
    )


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minima_match_brute_force(values, window_size):
    expected = [
        min(values[i : i + window_size]) for i in range(len(values) - window_size + 1)
    ]
    assert sliding_minima(np.array(values), window_size).tolist() == expected
