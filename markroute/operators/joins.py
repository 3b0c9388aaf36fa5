"""Many-to-one joins that handle skewed keys and inputs of any size."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from markroute.functions.names import quoted_col, unique_column_name
from markroute.session import (
    get_broadcast_threshold,
    get_max_rows_per_group,
    get_shuffle_partitions,
)
from markroute.storage import materialize

# A hash table row takes a header, an index slot and one word per column, plus its variable-length data.
_ROW_BYTES = 24
_COLUMN_BYTES = 8

# The sampling fraction is just high enough for a hot key to appear this many times.
_SAMPLES_PER_HOT_KEY = 32
# Using more salts than partitions distributes a hot key's rows evenly.
_SALTS_PER_PARTITION = 8


def total_bytes(schema: StructType) -> Column:
    """Return an aggregate expression estimating the hash table size, in bytes, of rows with this schema."""
    size = F.lit(_ROW_BYTES + _COLUMN_BYTES * len(schema)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size += _COLUMN_BYTES * F.zeroifnull(
                F.octet_length(F.to_json(field.name))
            ).cast("bigint")
    return F.zeroifnull(F.sum(size))


def estimate_size_bytes(rows: DataFrame, n_rows: int | None = None) -> int:
    """Estimate the in-memory size of ``rows``. File sizes are unreliable because a column may compress 1000x.

    All-numeric rows are fixed-width, so the scan is skipped for them if ``n_rows`` is provided.
    """
    if n_rows is not None and all(
        isinstance(field.dataType, NumericType) for field in rows.schema
    ):
        return n_rows * (_ROW_BYTES + _COLUMN_BYTES * len(rows.schema))
    return rows.agg(total_bytes(rows.schema)).first()[0]


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    return size <= get_broadcast_threshold(spark)


class HotKeySampler:
    """Lazily samples an input once so that multiple joins can share the sample for hot key detection."""

    def __init__(self, rows: DataFrame):
        self._rows = rows

    @cached_property
    def probes(self) -> DataFrame:
        return materialize(_sample_rows(self._rows), "probes")


def join_many_to_one(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    size: int | None = None,
    traffic: DataFrame | HotKeySampler | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with unique join keys. ``how`` is left, inner, left_semi or left_anti.

    The size of ``lookup_df`` is estimated unless ``size`` gives an upper bound in bytes. If it is small enough,
    it is broadcast to avoid shuffling ``rows``. Otherwise this falls back to :func:`join_salted`.
    """
    spark = rows.sparkSession
    size = estimate_size_bytes(lookup_df) if size is None else size
    if fits_broadcast(spark, size):
        return rows.join(F.broadcast(lookup_df), list(on), how)
    # A shuffle hash join avoids a sort but cannot spill, so each lookup partition must fit in memory.
    strategy = (
        "shuffle_hash"
        if fits_broadcast(spark, size // get_shuffle_partitions(spark))
        else "merge"
    )
    return join_salted(rows, lookup_df.hint(strategy), on, how, traffic=traffic)


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    traffic: DataFrame | HotKeySampler | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key in proportion to its share of the rows.

    Lookup rows are replicated once per salt; the replicas total a small multiple of the shuffle partition count.
    Hot keys are detected from ``traffic`` if provided, a cheaper input with some or all of the join key columns.

    A stream cannot be sampled up front, so its ``traffic`` should be historical data from the same source. Null
    keys in a stream are always salted. Unexpected hot keys are left to adaptive query execution, which splits
    skewed partitions in each micro-batch of a stateless stream.
    """
    n_salts = _salts_per_key(rows, on, rows if traffic is None else traffic)
    if n_salts is None and not rows.isStreaming:
        return rows.join(lookup_df, list(on), how)

    n_salts = F.lit(1) if n_salts is None else n_salts
    # Null keys never match, so their rows can go to any partition without replicating lookup rows.
    has_null_key = reduce(or_, (F.isnull(name) for name in on))
    salt_range = F.when(
        has_null_key, _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    ).otherwise(n_salts)
    # Numeric columns distinguish rows, and the partition id distinguishes duplicates. Unlike a random salt,
    # both are stable across task retries.
    numeric_cols = [
        quoted_col(field.name)
        for field in rows.schema
        if isinstance(field.dataType, NumericType)
    ]
    salt_col = unique_column_name("_salt", rows, lookup_df)
    salted = rows.withColumn(
        salt_col, F.pmod(F.hash(F.spark_partition_id(), *numeric_cols), salt_range)
    )
    replicated = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*on, salt_col], how).drop(salt_col)


def _sample_rows(rows: DataFrame) -> DataFrame:
    return rows.sample(
        min(1.0, _SAMPLES_PER_HOT_KEY / get_max_rows_per_group(rows.sparkSession)),
        seed=0,
    )


def _salts_per_key(
    rows: DataFrame, on: Sequence[str], traffic: DataFrame | HotKeySampler
) -> Column | None:
    """Return each key's salt count, or None if no hot keys are known. Affects partitioning only, never results.

    A hot key has over a quarter of an average partition's rows, so there are at most four per partition.
    """
    if isinstance(traffic, DataFrame) and traffic.isStreaming:
        return None
    sample = (
        traffic.probes if isinstance(traffic, HotKeySampler) else _sample_rows(traffic)
    )
    # Cast keys to their types in ``rows`` so that a narrower or wider key column produces the same hash.
    key_hash = F.xxhash64(
        *(
            F.col(name).try_cast(rows.schema[name].dataType)
            for name in on
            if name in sample.columns
        )
    )
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    counts_df = (
        sample.select(key_hash.alias("key"))
        .rollup("key")
        .count()
        .filter(F.col("count") >= _SAMPLES_PER_HOT_KEY)
    )
    counts = dict(counts_df.orderBy(F.desc("count")).take(4 * n_partitions + 1))
    total = counts.pop(None, 0)

    keys_by_salt_count = defaultdict(list)
    for key, count in counts.items():
        if count >= total / (4 * n_partitions):
            # Round up to a power of two to limit the number of key sets, and so the hash lookups per row.
            keys_by_salt_count[
                2
                ** math.ceil(
                    math.log2(_SALTS_PER_PARTITION * n_partitions * count / total)
                )
            ].append(key)
    cases = [
        F.when(key_hash.isin(keys), n_salts)
        for n_salts, keys in keys_by_salt_count.items()
    ]
    return F.coalesce(*cases, F.lit(1)) if cases else None


def select_new_rows(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Deduplicate ``rows`` by key and drop keys already in ``existing``. Rows sharing a key must be identical.

    Each task deduplicates locally before the shuffle, and the anti join reuses the resulting partitioning.
    """
    return (
        rows.dropDuplicates([key])
        .join(existing.select(key), key, "left_anti")
        .select(rows.columns)
    )


def select_new_rows_in_batch(
    batch: DataFrame, existing: DataFrame, key: str, n_rows: int | None = None
) -> DataFrame:
    """Like :func:`select_new_rows`, for a cached batch that may be much smaller than ``existing``.

    If the batch's keys are small enough, they are broadcast so that ``existing`` is filtered without a full shuffle.
    ``n_rows`` is the batch's row count, if already known.
    """
    keys = batch.select(key)
    if fits_broadcast(batch.sparkSession, estimate_size_bytes(keys, n_rows)):
        existing = existing.join(F.broadcast(keys), key, "left_semi")
    return select_new_rows(batch, existing, key)
