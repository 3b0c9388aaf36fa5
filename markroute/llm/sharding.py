"""Partition documents into size-bounded shards using extendible hashing. Runs entirely in the JVM.

A bucket holds the documents whose hashes share their first ``depth`` bits. Only buckets over the byte limit are
split on the next bit, so as the corpus grows, documents never move out of a shard that is still within the limit.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markroute.functions.names import unique_column_name
from markroute.llm.documents import row_key, settle, text_or_empty
from markroute.llm.expressions import let, with_struct_fields
from markroute.operators.joins import join_many_to_one

SHARD_BYTES = 32 * 2**20

_HASH_BITS = 62
# Extra bits examined per pass beyond what uniform buckets would need, so that one pass nearly always suffices.
_SPARE_BITS = 2


@dataclass(frozen=True)
class ShardDirectory:
    """An extendible hashing directory indexed by ``depth`` hash bits. ``shards`` has one row per non-empty shard.

    Each row has ``depth``, ``prefix``, ``shard_bytes``, ``shard_docs`` and a ``shard_id``, which is a 1 bit
    followed by the prefix bits. Shard n splits into shards 2n and 2n + 1.
    """

    shards: DataFrame
    depth: int

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``shard_id`` column. It is null for new documents that match no shard."""
        slot_col = unique_column_name("slot", docs)
        candidates_col = unique_column_name("options", docs)
        # A shard shallower than the directory spans several slots, while deeper shards share a slot.
        depth_diff = F.lit(self.depth) - F.col("depth")
        first_slot = F.when(
            depth_diff >= 0, _shift_left(F.col("prefix"), depth_diff)
        ).otherwise(_shift_right(F.col("prefix"), -depth_diff))
        last_slot = (
            first_slot + _shift_left(F.lit(1), F.greatest(depth_diff, F.lit(0))) - 1
        )
        slots = (
            self.shards.withColumn(
                slot_col, F.explode(F.sequence(first_slot, last_slot))
            )
            .groupBy(slot_col)
            .agg(
                F.collect_list(F.struct("depth", "prefix", "shard_id")).alias(
                    candidates_col
                )
            )
        )

        def find_shard(doc_hash: Column) -> Column:
            matching = F.filter(
                candidates_col,
                lambda shard: _hash_prefix(doc_hash, shard["depth"]) == shard["prefix"],
            )
            return F.struct(F.get(matching, 0)["shard_id"].alias("shard_id"))

        joined = join_many_to_one(
            docs.withColumn(slot_col, _hash_prefix(document_hash(), F.lit(self.depth))),
            slots,
            [slot_col],
        )
        return with_struct_fields(joined, let(document_hash(), find_shard)).drop(
            slot_col, candidates_col
        )


def document_hash() -> Column:
    """Hash the id and text together, so that neither a hot id nor duplicate texts skew a single bucket."""
    return F.shiftrightunsigned(F.xxhash64(row_key()), 64 - _HASH_BITS)


def plan_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> ShardDirectory:
    """Split buckets until each holds at most ``max_bytes`` of UTF-8 text.

    A null text counts as zero bytes, and a null id is hashed like any other. A single text, or rows with the same
    id and text, cannot be split: if they exceed the limit, they get their own shard, flagged ``oversized``.
    Empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("A shard must hold at least one byte.")
    doc_sizes = docs.select(
        document_hash().alias("hash"), F.octet_length(text_or_empty()).alias("n_bytes")
    )
    pending = settle(doc_sizes, "document-sizes")
    largest_bytes = pending.agg(F.sum("n_bytes")).first()[0] or 0
    min_depth = 0
    depths = []
    shard_dfs = []
    while largest_bytes is not None:
        max_depth = min(
            _HASH_BITS,
            min_depth + (largest_bytes // max_bytes).bit_length() + _SPARE_BITS,
        )
        buckets = settle(
            _split_buckets(pending, min_depth, max_depth, max_bytes), "buckets"
        )
        shard_dfs.append(buckets.filter("NOT splits"))
        depths.append(max_depth)
        overflow_buckets = buckets.filter(
            F.col("splits") & (F.col("depth") == max_depth)
        )
        largest_bytes = overflow_buckets.agg(F.max("shard_bytes")).first()[0]
        if largest_bytes is not None:
            with_prefix = pending.withColumn(
                "prefix", _hash_prefix(F.col("hash"), F.lit(max_depth))
            )
            overflow_docs = join_many_to_one(
                with_prefix, overflow_buckets.select("prefix"), ["prefix"], "left_semi"
            )
            pending = settle(overflow_docs, "document-sizes")
            min_depth = max_depth + 1

    shard_id = _shift_left(F.lit(1), F.col("depth")) + F.col("prefix")
    oversized = F.col("shard_bytes") > max_bytes
    columns = [
        shard_id.alias("shard_id"),
        "depth",
        "prefix",
        "shard_bytes",
        "shard_docs",
        oversized.alias("oversized"),
    ]
    return ShardDirectory(reduce(DataFrame.union, shard_dfs).select(columns), depths[0])


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = SHARD_BYTES
) -> ShardDirectory:
    """Write each shard from :func:`plan_shards` as a Parquet file under ``shards``, then write the ``directory``."""
    directory = plan_shards(docs, max_bytes)
    directory.assign(docs).repartition("shard_id").write.partitionBy(
        "shard_id"
    ).parquet(f"{output_dir}/shards")
    directory.shards.write.parquet(f"{output_dir}/directory")
    return directory


def _split_buckets(
    pending: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets produced by splitting between two depths. ``splits`` flags those that must split again."""

    def aggregate_stats(df: DataFrame, *keys: Column | str) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("shard_bytes", "shard_docs"))
        return df.groupBy(*keys).agg(
            *sums, F.min("low").alias("low"), F.max("high").alias("high")
        )

    doc_stats = pending.selectExpr(
        "n_bytes AS shard_bytes", "1 AS shard_docs", "hash AS low", "hash AS high"
    )
    leaf_stats = aggregate_stats(
        doc_stats, _hash_prefix(F.col("low"), F.lit(max_depth))
    )
    at_all_depths = leaf_stats.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    buckets = aggregate_stats(
        at_all_depths,
        "depth",
        _hash_prefix(F.col("low"), F.col("depth")).alias("prefix"),
    )

    siblings = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_stats = [
        F.sum("shard_bytes").over(siblings),
        F.min("low").over(siblings),
        F.max("high").over(siblings),
    ]

    def should_split(n_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (n_bytes > max_bytes) & (min_hash < max_hash)

    return buckets.withColumns(
        {
            "arises": (F.col("depth") == min_depth) | should_split(*parent_stats),
            "splits": should_split(F.col("shard_bytes"), F.col("low"), F.col("high")),
        }
    ).filter("arises")


def _hash_prefix(doc_hash: Column, depth: Column) -> Column:
    return _shift_right(doc_hash, _HASH_BITS - depth)


def _shift_left(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value.cast("bigint"), bits)


def _shift_right(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)
