"""Tests for sharding against a reference implementation that splits buckets one hash bit at a time."""

import pytest

from markroute.llm.queries import documents_by_shard
from markroute.llm.sharding import document_hash, plan_shards, write_shards
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, uses_python_worker


def split(items, max_bytes, shard_id=1):
    """Recursively split (hash, size in bytes, doc_id) tuples by hash prefix, yielding (shard_id, items) pairs."""
    if (
        sum(size for _, size, _ in items) > max_bytes
        and len({doc_hash for doc_hash, _, _ in items}) > 1
    ):
        for bit in (0, 1):
            child_items = [
                item
                for item in items
                if item[0] >> (62 - shard_id.bit_length()) & 1 == bit
            ]
            yield from split(child_items, max_bytes, 2 * shard_id + bit)
    elif items:
        yield shard_id, items


@pytest.mark.parametrize("limit", [3000, 10**6])
def test_splits_only_oversized_buckets(spark, either_size, limit):
    docs = with_clashing_columns(
        create_documents_df(
            spark,
            [
                *make_edge_case_documents(),
                *((7, generate_text(n, n)) for n in range(200)),
            ],
        )
    )
    hashed_rows = docs.select(document_hash(), "text", "doc_id").collect()
    expected = dict(
        split(
            [
                (doc_hash, len((text or "").encode()), doc_id)
                for doc_hash, text, doc_id in hashed_rows
            ],
            limit,
        )
    )
    directory = plan_shards(docs, limit)

    shard_sizes = {
        shard_id: sum(size for _, size, _ in items)
        for shard_id, items in expected.items()
    }
    shard_stats = directory.shards.select(
        "shard_id", "shard_bytes", "shard_docs", "oversized"
    )
    assert to_multiset(shard_stats) == to_multiset(
        (shard_id, size, len(expected[shard_id]), size > limit)
        for shard_id, size in shard_sizes.items()
    )
    assigned = directory.assign(docs)
    expected_assignments = (
        (shard_id, doc_id)
        for shard_id, items in expected.items()
        for _, _, doc_id in items
    )
    assert to_multiset(assigned.select("shard_id", "doc_id")) == to_multiset(
        expected_assignments
    )
    assert sorted(assigned.columns) == sorted(docs.columns) and not uses_python_worker(
        assigned
    )


def test_adding_documents_only_splits_existing_shards(spark):
    docs = create_documents_df(spark, [(n, generate_text(n, 50)) for n in range(300)])
    initial_docs = docs.filter("doc_id < 200")
    before, after = (
        dict(plan_shards(df, 4000).assign(initial_docs).drop("text").collect())
        for df in (initial_docs, docs)
    )
    assert all(
        bin(after[doc_id]).startswith(bin(shard_id))
        for doc_id, shard_id in before.items()
    )


def test_writes_one_file_per_shard(spark, tmp_path):
    docs = create_documents_df(spark, [(n, generate_text(n, 50)) for n in range(100)])
    directory = write_shards(docs, str(tmp_path), 5000)
    assert (
        len(list(tmp_path.glob("shards/*/*.parquet"))) == directory.shards.count() > 4
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).drop("shard_id")
    ) == to_multiset(docs)


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert (
        write_shards(create_documents_df(spark, []), str(tmp_path)).shards.collect()
        == []
    )


def test_query_lists_every_stored_document(spark, data_dir):
    expected = (
        (doc_id, len(text.encode()))
        for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(
        documents_by_shard(spark, data_dir).select("doc_id", "n_bytes")
    ) == to_multiset(expected)
