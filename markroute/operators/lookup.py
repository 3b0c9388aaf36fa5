"""Key/value lookup tables that are read once, validated and snapshotted for the duration of a run.

Caching does not give a stable snapshot, because Spark reloads the cache after a write to the table or the
loss of an executor. Lookup entries are therefore inlined in the query plan or copied to shared storage.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegralType,
    StringType,
    StructType,
)

from markroute.operators.joins import (
    fits_broadcast,
    join_many_to_one,
    estimate_size_bytes,
    total_bytes,
)
from markroute.session import get_shuffle_partitions
from markroute.storage import materialize, materialize_bucketed

# A map literal is serialized with every task and searched linearly, so it only outperforms a join when small.
MAX_INLINE_ENTRIES = 64
_MAX_INLINE_CHARACTERS = 65_536

_INLINE_TYPES = (BooleanType, IntegralType, StringType)
_BYTES_PER_BUCKET = 512 * 2**20
_MATCHED_COL = "_matched"
_PROBLEM_COL = "_problem"
_KEY_COL = "_key"


class InvalidLookupError(ValueError):
    """Raised when a lookup table fails validation."""


class Lookup(ABC):
    """Maps each key to at most one set of values. Lookups loaded from equal entries compare equal at any size."""

    @property
    def is_large(self) -> bool:
        """Whether joining this lookup requires a shuffle, making a micro-batch worth caching first."""
        return False

    @property
    @abstractmethod
    def is_empty(self) -> bool:
        """Whether the lookup has no entries."""

    @abstractmethod
    def attach(
        self, rows: DataFrame, on: str, traffic: DataFrame | None = None
    ) -> DataFrame:
        """Add the value columns and a ``_matched`` column that is null for unmatched rows."""


@dataclass(frozen=True)
class InlineLookup(Lookup):
    """A small lookup inlined in the query plan. The first field of the schema is the key."""

    entries: Mapping[object, tuple]
    schema: StructType

    @property
    def is_empty(self) -> bool:
        return not self.entries

    def attach(
        self, rows: DataFrame, on: str, traffic: DataFrame | None = None
    ) -> DataFrame:
        key_field = self.schema[0]
        value_schema = self.schema[1:]
        pairs = [
            {"key": k, "values": dict(zip(value_schema.names, entry))}
            for k, entry in self.entries.items()
        ]
        pair_type = (
            StructType().add("key", key_field.dataType).add("values", value_schema)
        )
        # The optimizer constant-folds this. Passing JSON takes one JVM call instead of several per value.
        lookup_map = F.map_from_entries(
            F.from_json(
                F.lit(json.dumps(pairs)), ArrayType(pair_type), {"mode": "FAILFAST"}
            )
        )
        values = F.try_element_at(lookup_map, F.col(on))
        return rows.select(
            "*",
            values.alias(_MATCHED_COL),
            *(values[name].alias(name) for name in value_schema.names),
        )


@dataclass(frozen=True)
class StoredLookup(Lookup):
    """A lookup on shared storage, broadcast only if its in-memory ``size`` in bytes is within the threshold.

    Larger lookups are bucketed. A cached micro-batch is cheap to rescan, so its distinct keys are used to prefilter
    the buckets with a semi join. The full lookup is therefore shuffled once per run rather than once per batch.
    """

    entries: DataFrame = field(compare=False)
    key: str
    size: int
    checksum: int

    @property
    def is_large(self) -> bool:
        return not fits_broadcast(self.entries.sparkSession, self.size)

    @property
    def is_empty(self) -> bool:
        return self.size == 0

    def attach(
        self, rows: DataFrame, on: str, traffic: DataFrame | None = None
    ) -> DataFrame:
        keyed = rows.withColumn(_KEY_COL, F.col(on))
        lookup_df = self.entries.withColumnRenamed(self.key, _KEY_COL).withColumn(
            _MATCHED_COL, F.lit(True)
        )
        if self.is_large and rows.is_cached:
            lookup_df = lookup_df.join(
                keyed.select(_KEY_COL).distinct(), _KEY_COL, "left_semi"
            )
        traffic_keys = (
            None if traffic is None else traffic.select(F.col(on).alias(_KEY_COL))
        )
        return join_many_to_one(
            keyed, lookup_df, [_KEY_COL], size=self.size, traffic=traffic_keys
        ).drop(_KEY_COL)


def inline_lookup(mapping: Mapping, schema: str) -> Lookup:
    """A lookup from a literal map. The schema declares key and value, as in ``"mark int, word string"``."""
    if None in mapping:
        _raise_invalid_entry(None, "null_key")
    return InlineLookup(
        {key: (value,) for key, value in mapping.items()}, StructType.fromDDL(schema)
    )


def lookup_entries(
    df: DataFrame, key: str, value: str, *, strict: bool = False
) -> DataFrame:
    """Cast two columns of a raw table to a 32-bit integer ``entry_key`` and a string ``entry_value``.

    Invalid rows are flagged in ``problem`` as ``null_key``, ``key_overflow`` or ``null_label``. Out-of-range keys
    never wrap around, since they could collide with other keys. With ``strict``, an invalid row fails the job.
    """
    entry_key = F.col(key).try_cast("int")
    problem = (
        F.when(F.col(key).isNull(), "null_key")
        .when(entry_key.isNull(), "key_overflow")
        .when(F.col(value).isNull(), "null_label")
    )
    if strict:
        # Assert inside a filter so that column pruning cannot remove the check.
        error_msg = F.concat(F.lit("The lookup has an unusable entry: "), problem)
        df = df.filter(F.assert_true(problem.isNull(), error_msg).isNull())
    entry_cols = {
        "entry_key": entry_key,
        "entry_value": F.col(value).cast("string"),
        "problem": problem,
    }
    return df.withColumns(entry_cols).drop(*({key, value} - set(entry_cols)))


def lookup_view(df: DataFrame, key: str, *, problem: str | None = None) -> Lookup:
    """Snapshot a table of any size as a lookup from ``key`` to its other columns.

    Raises :class:`InvalidLookupError` on a null or duplicate key, or on any row flagged in the column
    named by ``problem``.
    """
    schema = StructType(
        [df.schema[key], *(f for f in df.schema if f.name not in (key, problem))]
    )
    null_key = F.when(F.col(key).isNull(), "null_key")
    flagged = df.select(
        *schema.names,
        (F.coalesce(problem, null_key) if problem else null_key).alias(_PROBLEM_COL),
    )

    if all(isinstance(column.dataType, _INLINE_TYPES) for column in schema):
        first_rows = flagged.take(MAX_INLINE_ENTRIES + 1)
        if (
            len(first_rows) <= MAX_INLINE_ENTRIES
            and len(json.dumps(first_rows)) <= _MAX_INLINE_CHARACTERS
        ):
            key_counts = Counter(row[key] for row in first_rows)
            for row in first_rows:
                if row[_PROBLEM_COL] or key_counts[row[key]] > 1:
                    _raise_invalid_entry(row[key], row[_PROBLEM_COL])
            return InlineLookup({row[key]: row[1:-1] for row in first_rows}, schema)
    return _store(flagged, key, schema)


def _store(flagged: DataFrame, key: str, schema: StructType) -> Lookup:
    """Materialize the entries, then validate and size the snapshot, since the source table could change."""
    spark = flagged.sparkSession
    estimated_size = estimate_size_bytes(flagged)
    if fits_broadcast(spark, estimated_size):
        snapshot = materialize(flagged, "lookup")
    else:
        n_buckets = max(
            get_shuffle_partitions(spark), estimated_size // _BYTES_PER_BUCKET
        )
        snapshot = materialize_bucketed(flagged, "lookup", key, n_buckets)
    entry_hash = F.xxhash64(*schema.names, *(F.isnull(name) for name in schema.names))
    key_stats = snapshot.groupBy(F.col(key).alias(_KEY_COL)).agg(
        F.count("*").alias("rows"),
        F.max(_PROBLEM_COL).alias(_PROBLEM_COL),
        total_bytes(schema).alias("size"),
        F.bit_xor(entry_hash).alias("checksum"),
    )
    is_invalid = (F.col("rows") > 1) | F.col(_PROBLEM_COL).isNotNull()
    max_invalid_entry = F.max(F.when(is_invalid, F.struct(_KEY_COL, _PROBLEM_COL)))
    size, checksum, invalid_entry = key_stats.agg(
        F.sum("size"), F.bit_xor("checksum"), max_invalid_entry
    ).first()
    if invalid_entry:
        _raise_invalid_entry(*invalid_entry)
    return StoredLookup(snapshot.drop(_PROBLEM_COL), key, size or 0, checksum or 0)


def _raise_invalid_entry(key: object, problem: str | None) -> None:
    raise InvalidLookupError(
        f"The lookup has an unusable entry: {problem or 'repeated_key'}, at the key {key!r}."
    )


def lookup_enrich(
    rows: DataFrame,
    lookup: Lookup,
    on: str,
    *,
    strict: bool = False,
    matched_as: str | None = None,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Add the lookup's value columns for the join key ``on``. Each input row produces exactly one output row.

    A null or unmatched key yields null values, or fails the job with ``strict``. ``matched_as`` names a boolean
    column that distinguishes an unmatched key from a null value. If the lookup is too large to broadcast, hot keys
    are detected from ``traffic`` instead of ``rows``; for a stream, pass historical data from the same source.
    """
    enriched = lookup.attach(rows, on, traffic)
    if duplicate_cols := [
        name for name, count in Counter(enriched.columns).items() if count > 1
    ]:
        raise ValueError(
            f"The rows already have the lookup's columns {duplicate_cols}."
        )
    is_matched = F.col(_MATCHED_COL).isNotNull()
    if strict:
        error_msg = F.format_string(
            "The lookup has no entry for the key %s.", F.col(on)
        )
        enriched = enriched.filter(F.assert_true(is_matched, error_msg).isNull())
    if matched_as:
        enriched = enriched.withColumn(matched_as, is_matched)
    return enriched.drop(_MATCHED_COL)


def lookup_replace(
    rows: DataFrame,
    lookup: Lookup,
    on: str,
    *,
    strict: bool = False,
    matched_as: str | None = None,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`lookup_enrich`, but drop the join key column from the result."""
    return lookup_enrich(
        rows, lookup, on, strict=strict, matched_as=matched_as, traffic=traffic
    ).drop(on)
