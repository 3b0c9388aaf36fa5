"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from markroute.llm.components import connected_components
from markroute.llm.minhash import (
    SimilarityConfig,
    compute_shingle_sets,
    compute_signatures,
)
from markroute.llm.near_duplicates import (
    drop_near_duplicates,
    filter_link_candidates,
    near_duplicates,
)
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.support import to_multiset, create_df


def brute_force(rows, shingle_words):
    tokenized = [
        [word.encode().lower() for word in split_words(text)] for _, text in rows
    ]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, 1))
        }
        - {()}
        for words in tokenized
    ]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        canonical_id = min(
            (rows[member][0] for member in group if rows[member][0] is not None),
            default=None,
        )
        yield doc_id, len(shingles), canonical_id, doc_id == canonical_id


def test_edge_case_groups_match_brute_force(spark):
    actual = near_duplicates(
        with_clashing_columns(create_documents_df(spark, make_edge_case_documents())),
        SimilarityConfig(shingle_words=4),
    )
    assert to_multiset(actual) == to_multiset(
        brute_force(make_edge_case_documents(), 4)
    )


def test_splitting_skewed_group_into_blocks_preserves_links(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("markroute.llm.near_duplicates._HUB_COPIES_AT_ONCE", 3)
    original = generate_text(0, 200)
    dissimilar_texts = [
        apply_random_edits(original, seed, 7) for seed in range(100, 125)
    ]
    # Each dissimilar text has its own near duplicate, which can only be found by comparing all blocks.
    texts = [
        original,
        *(apply_random_edits(original, seed, seed % 5) for seed in range(60)),
        *dissimilar_texts,
    ]
    texts += [
        apply_random_edits(text, 200 + seed, 1)
        for seed, text in enumerate(dissimilar_texts)
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    expected = to_multiset(brute_force(rows, 5))
    assert len({component for _, _, component, _ in expected}) > 15
    assert (
        to_multiset(
            near_duplicates(create_documents_df(spark, rows), block_shingles=3000)
        )
        == expected
    )


def test_templated_page_groups_match_brute_force(spark):
    # Pages with little unique text match on the shared template. The rest match only their edited copies.
    pages = [
        f"{generate_text(0, 200)} {generate_text(seed, 15 + seed % 50)}"
        for seed in range(1, 120)
    ]
    rows = list(
        enumerate([*pages, *(apply_random_edits(page, 0, 1) for page in pages[::7])])
    )
    assert to_multiset(
        near_duplicates(create_documents_df(spark, rows), block_shingles=3000)
    ) == to_multiset(brute_force(rows, 5))


def test_link_candidates_require_sufficient_overlap_with_another_component(spark):
    def make_member_row(node, component, word_prefix, n_extra_words):
        words = [
            *(f"template{n}" for n in range(80)),
            *(f"{word_prefix}{n}" for n in range(n_extra_words)),
        ]
        return 0, node, component, len(words), " ".join(words)

    at_threshold = [make_member_row(1, 1, "a", 10), make_member_row(2, 2, "b", 10)]
    below_threshold = [make_member_row(3, 3, "c", 11), make_member_row(4, 4, "d", 11)]
    same_component = [make_member_row(5, 5, "e", 40), make_member_row(6, 5, "e", 41)]
    different_components = [
        make_member_row(7, 7, "f", 40),
        make_member_row(8, 8, "f", 41),
    ]
    schema = "hub bigint, node bigint, component bigint, n_shingles bigint, text string"
    members = create_df(
        spark,
        [*at_threshold, *below_threshold, *same_component, *different_components],
        schema,
    )
    assert to_multiset(
        filter_link_candidates(members, SimilarityConfig(shingle_words=1)).select(
            "node"
        )
    ) == to_multiset([1, 2, 7, 8])


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{i}" for i in range(400)]
    chain = [
        (100 - step, " ".join(words[10 * step : 10 * step + 94])) for step in range(20)
    ]
    below_threshold = (1, " ".join(words[201 : 201 + 94]))
    actual = near_duplicates(create_documents_df(spark, [*chain, below_threshold]))
    assert to_multiset(actual.select("component_id")) == {81: 20, 1: 1}


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = generate_text(0, 100)
    rows = [
        (5, text),
        (5, text),
        (5, apply_random_edits(text, 0, 1)),
        (7, text.upper().replace("Ü", "ü").replace("É", "é")),
    ]
    docs = with_clashing_columns(
        create_documents_df(
            spark, [*rows, (None, generate_text(1, 60)), (8, ""), (9, None), (9, None)]
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "kept")) == {
        (doc_id, "extra"): 1 for doc_id in (5, None, 8, 9)
    }


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates(create_documents_df(spark, [])).collect() == []


def test_minhash_estimate_is_unbiased_with_expected_variance():
    pairs = [
        [
            " ".join(f"w{seed}x{n}" for n in range(start, start + 90))
            for start in (0, 10)
        ]
        for seed in range(2000)
    ]
    signatures = compute_signatures(
        compute_shingle_sets(pa.array([text for pair in pairs for text in pair]), 1),
        128,
    )
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=0.5)
    assert collisions.std() == pytest.approx(np.sqrt(128 * 0.8 * 0.2), rel=0.1)
    assert collisions.min() >= SimilarityConfig().min_collisions


def test_connected_components_of_long_shuffled_paths(spark):
    nodes = random.Random(0).sample(range(200), 200)
    paths = [nodes[:120], nodes[120:]]
    edges = [pair for path in paths for pair in zip(path, path[1:])]
    expected = {
        (node, min(path)): 1 for path in paths for node in path if node != min(path)
    }
    assert (
        to_multiset(
            connected_components(
                create_df(spark, [*edges, (7, 7)], "a bigint, b bigint")
            )
        )
        == expected
    )
