"""Tests for exact deduplication and the cuckoo filter index that supports it."""

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from markroute.llm import exact_duplicates as exact
from markroute.llm.cuckoo import CuckooFilter, CuckooIndex
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset


def brute_force(rows):
    normalized = [
        (doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", text or "")) for doc_id, text in rows
    ]
    for doc_id, text in normalized:
        group_ids = [
            other_id for other_id, other_text in normalized if other_text == text
        ]
        canonical_id = min(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, canonical_id, len(
            group_ids
        ), doc_id == canonical_id, hashlib.sha256(text.encode()).hexdigest()


def test_groups_edge_cases_and_skewed_texts_by_content(spark, either_size):
    rows = [
        *make_edge_case_documents(),
        *((100 + n, generate_text(n if n % 3 else 0, 5)) for n in range(300)),
    ]
    assert to_multiset(
        exact.find_exact_duplicates(
            with_clashing_columns(create_documents_df(spark, rows))
        )
    ) == to_multiset(brute_force(rows))


def test_digest_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact, "_short_digest", lambda sha256: F.ascii(sha256).cast("bigint") % 2
    )
    rows = [(n, generate_text(n % 20, 5)) for n in range(30)]
    assert to_multiset(
        exact.find_exact_duplicates(create_documents_df(spark, rows))
    ) == to_multiset(brute_force(rows))


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (2, "a\nb"),
        (3, "a  b"),
        (None, "a b"),
        (None, "c"),
        (4, None),
        (5, ""),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    deduplicated = exact.drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "row_key")) == {
        (2, "extra"): 1,
        (None, "extra"): 1,
        (4, "extra"): 1,
    }


def test_empty_input_returns_no_groups(spark):
    assert exact.find_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_saved_index_reflects_inserts_and_deletes_after_resharding(spark, tmp_path):
    existing_docs = create_documents_df(
        spark, [(n, generate_text(n, 8)) for n in range(400)]
    )
    index, _ = CuckooIndex.empty(spark, keys_per_shard=60).insert(
        exact.text_digests(existing_docs.filter("doc_id < 100"))
    )
    index, _ = index.insert(exact.text_digests(existing_docs.filter("doc_id >= 100")))
    assert index.n_shards >= 400 / 60
    index.delete(exact.text_digests(existing_docs.filter("doc_id IN (7, 300)"))).save(
        str(tmp_path / "index")
    )

    index = CuckooIndex.load(spark, str(tmp_path / "index"))
    new_docs = create_documents_df(
        spark,
        [
            (1000 + n, generate_text(n, 8).replace(" ", "\n"))
            for n in (6, 7, 299, 300, 400)
        ],
    )
    assert index.digests().count() == 398
    assert to_multiset(
        exact.find_indexed_duplicates(new_docs, existing_docs, index)
    ) == {(1006, 6): 1, (1299, 299): 1}


def test_filter_resizes_on_overflow_with_low_false_positive_rate():
    rng = random.Random(0)
    keys = [rng.getrandbits(64) - 2**63 for _ in range(60_000)]
    cuckoo = CuckooFilter()
    for key in keys[:30_000]:
        cuckoo.add(key)
    assert len(cuckoo.slots) == 2**15
    assert all(key in cuckoo for key in keys[:30_000])
    assert sum(key in cuckoo for key in keys[30_000:]) < 15


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.booleans(), st.integers(0, 30), st.integers(0, 3)), max_size=300
    )
)
def test_delete_preserves_other_keys_with_same_fingerprint(operations):
    cuckoo, expected_keys = CuckooFilter(), set()
    for is_insert, fingerprint, low_bits in operations:
        for target in (cuckoo, expected_keys):
            (target.add if is_insert else target.discard)(
                fingerprint << 48 | fingerprint << 24 | low_bits
            )
    assert all(key in cuckoo for key in expected_keys)
    assert sum(map(bool, cuckoo.slots)) == len(expected_keys)
