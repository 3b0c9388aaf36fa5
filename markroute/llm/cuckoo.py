"""A membership index of 64-bit digests, stored as one cuckoo filter (Fan et al., 2014) per table row."""

from __future__ import annotations

import math
import random
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from markroute.llm.documents import settle
from markroute.session import get_shuffle_partitions

KEYS_PER_SHARD = 250_000

_SLOTS_PER_BUCKET = 4
_INITIAL_SLOTS = 64
_MAX_KICKS = 500
_DIGEST_LIST_TYPE = pa.list_(pa.int64())
_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "slots": pa.binary(),
        "keys": _DIGEST_LIST_TYPE,
        "hits": _DIGEST_LIST_TYPE,
    }
)


class CuckooFilter:
    """A cuckoo filter with 16-bit fingerprints and four slots per bucket.

    It has no false negatives and a false positive rate of about 1 in 10,000. Lookups only need ``slots``;
    ``keys`` makes deletion safe and allows the filter to be rebuilt on overflow.
    """

    def __init__(
        self, slots: bytes = bytes(2 * _INITIAL_SLOTS), keys: Iterable[int] = ()
    ):
        self.slots = array("H", slots)
        self.keys = set(keys)
        self._random = random.Random(0)

    def __contains__(self, key: int) -> bool:
        fingerprint, *buckets = self._homes(key)
        return self._find(fingerprint, buckets) is not None

    def add(self, key: int) -> None:
        if key in self.keys:
            return
        self.keys.add(key)
        inserted = self._place(key)
        while not inserted:
            self.slots = array("H", [0]) * (2 * len(self.slots))
            inserted = all(map(self._place, self.keys))

    def discard(self, key: int) -> None:
        """Remove a key if present. Unknown keys are ignored to avoid deleting a colliding key's fingerprint."""
        if key in self.keys:
            self.keys.remove(key)
            fingerprint, *buckets = self._homes(key)
            self.slots[self._find(fingerprint, buckets)] = 0

    def _homes(self, key: int) -> tuple[int, int, int]:
        fingerprint = (key >> 48) & 0xFFFF or 1
        bucket = (key >> 24) % (len(self.slots) // _SLOTS_PER_BUCKET)
        return fingerprint, bucket, self._other_bucket(bucket, fingerprint)

    def _other_bucket(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x5BD1E995 >> 8)) % (
            len(self.slots) // _SLOTS_PER_BUCKET
        )

    def _find(self, value: int, buckets: list[int]) -> int | None:
        for bucket in buckets:
            bucket_start = bucket * _SLOTS_PER_BUCKET
            if value in self.slots[bucket_start : bucket_start + _SLOTS_PER_BUCKET]:
                return self.slots.index(value, bucket_start)
        return None

    def _place(self, key: int) -> bool:
        fingerprint, *buckets = self._homes(key)
        for _ in range(_MAX_KICKS):
            if (free_slot := self._find(0, buckets)) is not None:
                self.slots[free_slot] = fingerprint
                return True
            eviction_slot = buckets[0] * _SLOTS_PER_BUCKET + self._random.randrange(
                _SLOTS_PER_BUCKET
            )
            fingerprint, self.slots[eviction_slot] = (
                self.slots[eviction_slot],
                fingerprint,
            )
            buckets = [self._other_bucket(buckets[0], fingerprint)]
        return False


@dataclass(frozen=True)
class CuckooIndex:
    """An index with one cuckoo filter per shard. Inputs need a ``digest`` column, and updates return a new index."""

    shards: DataFrame
    n_shards: int
    keys_per_shard: int = KEYS_PER_SHARD

    @classmethod
    def empty(
        cls, spark: SparkSession, keys_per_shard: int = KEYS_PER_SHARD
    ) -> CuckooIndex:
        return cls(
            spark.createDataFrame(_SHARD_SCHEMA.empty_table()),
            get_shuffle_partitions(spark),
            keys_per_shard,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, keys_per_shard: int = KEYS_PER_SHARD
    ) -> CuckooIndex:
        shards_df = spark.read.parquet(path)
        n_shards = shards_df.agg(F.max("n_shards")).first()[
            0
        ] or get_shuffle_partitions(spark)
        return cls(shards_df.drop("n_shards"), n_shards, keys_per_shard)

    def save(self, path: str) -> None:
        self.shards.select(
            "shard", "slots", "keys", F.lit(self.n_shards).alias("n_shards")
        ).write.parquet(path)

    def digests(self) -> DataFrame:
        return self.shards.select(F.explode("keys").alias("digest"))

    def insert(self, digests_df: DataFrame) -> tuple[CuckooIndex, DataFrame]:
        """Insert digests and return the new index and the candidate duplicates, which may include false positives."""
        index = self._with_room_for(digests_df.count())
        inserts_df = digests_df.select("digest").mapInArrow(
            _cap_duplicate_digests, "digest bigint"
        )
        shards_df = settle(
            index._by_shard(inserts_df, "keys").applyInArrow(
                _insert, from_arrow_schema(_SHARD_SCHEMA)
            ),
            "filters",
        )
        return replace(index, shards=shards_df), shards_df.select(
            F.explode("hits").alias("digest")
        )

    def delete(self, digests_df: DataFrame) -> CuckooIndex:
        deletes_df = digests_df.select("digest").distinct()
        shards_df = self._by_shard(deletes_df, "keys").applyInArrow(
            _delete, from_arrow_schema(_SHARD_SCHEMA)
        )
        return replace(self, shards=settle(shards_df, "filters"))

    def probe(self, digests_df: DataFrame) -> DataFrame:
        """Return the distinct digests that may be in the index. Reads only fingerprints, not the stored keys."""
        return self._by_shard(digests_df.select("digest").distinct()).applyInArrow(
            _probe, "digest bigint"
        )

    def _by_shard(self, digests_df: DataFrame, *extra_columns: str):
        sharded_df = digests_df.dropna().select(
            F.pmod("digest", F.lit(self.n_shards)).alias("shard"), "digest"
        )
        # Alias the columns to avoid self-join ambiguity, since the digests may be derived from this index.
        filters_df = self.shards.select(
            *(F.col(name).alias(name) for name in ("shard", "slots", *extra_columns))
        )
        return filters_df.groupBy("shard").cogroup(sharded_df.groupBy("shard"))

    def _with_room_for(self, n_new_keys: int) -> CuckooIndex:
        """Reshard the index if the new keys could otherwise put too many keys in one task."""
        n_existing_keys = self.shards.agg(F.sum(F.size("keys"))).first()[0] or 0
        n_required_shards = math.ceil(
            (n_existing_keys + n_new_keys) / self.keys_per_shard
        )
        if n_required_shards <= self.n_shards:
            return self
        resized_index = CuckooIndex(
            self.shards.limit(0),
            max(n_required_shards, 2 * self.n_shards),
            self.keys_per_shard,
        )
        return (
            resized_index.insert(self.digests())[0]
            if n_existing_keys
            else resized_index
        )


def _cap_duplicate_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep at most two copies of each digest per batch to reduce shuffle skew. Two suffice to detect a duplicate."""
    for batch in batches:
        digests, counts = pc.value_counts(batch["digest"]).flatten()
        yield pa.record_batch(
            {
                "digest": pa.concat_arrays(
                    [digests, digests.filter(pc.greater(counts, 1))]
                )
            }
        )


def _deserialize_filter(stored: pa.Table) -> CuckooFilter:
    return (
        CuckooFilter(**stored.drop_columns("shard").to_pylist()[0])
        if stored.num_rows
        else CuckooFilter()
    )


def _serialize_filter(
    shard: tuple[pa.Scalar], cuckoo_filter: CuckooFilter, hits: set[int]
) -> pa.Table:
    return pa.table(
        [
            [shard[0].as_py()],
            [cuckoo_filter.slots.tobytes()],
            [sorted(cuckoo_filter.keys)],
            [sorted(hits)],
        ],
        _SHARD_SCHEMA,
    )


def _insert(shard: tuple[pa.Scalar], stored: pa.Table, arrivals: pa.Table) -> pa.Table:
    cuckoo_filter = _deserialize_filter(stored)
    hits = set()
    for digest in arrivals["digest"].to_numpy().tolist():
        if digest in cuckoo_filter:
            hits.add(digest)
        cuckoo_filter.add(digest)
    return _serialize_filter(shard, cuckoo_filter, hits)


def _delete(shard: tuple[pa.Scalar], stored: pa.Table, leaving: pa.Table) -> pa.Table:
    cuckoo_filter = _deserialize_filter(stored)
    for digest in leaving["digest"].to_numpy().tolist():
        cuckoo_filter.discard(digest)
    return _serialize_filter(shard, cuckoo_filter, set())


def _probe(stored: pa.Table, asked: pa.Table) -> pa.Table:
    cuckoo_filter = _deserialize_filter(stored)
    hits = [
        digest
        for digest in asked["digest"].to_numpy().tolist()
        if digest in cuckoo_filter
    ]
    return pa.table({"digest": pa.array(hits, pa.int64())})
