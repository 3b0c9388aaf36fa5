"""Write web pages to a sharded WARC archive and read them back.

Records are range-partitioned and sorted by URL and page id, and each range rolls over to a new file by compressed
size. Range boundaries, record ids and gzip frames depend only on the pages, so the same input produces byte-identical
output on any cluster. Files are written under temporary names and committed by the manifest, which is written last.
Readers only open files listed in the manifest, so they never see partial output from failed tasks.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from markroute import storage
from markroute.llm.documents import settle
from markroute.llm.expressions import collection_literal
from markroute.llm.warc_files import (
    WarcError,
    format_record,
    read_file,
    write_rolling_files,
)
from markroute.operators.joins import join_many_to_one

FILE_BYTES = 128 * 2**20

# Uncompressed payload size per range, as a multiple of the file size, so that most files are full.
_FILES_PER_RANGE = 16
_SAMPLES_PER_RANGE = 16
_HEADER_BYTES = 500
_ROW_BATCH_SIZE = 256
_BATCH_BYTES = 4 * 2**20

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_bytes": pa.int64(),
        "n_records": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)


def write_warc(
    pages: DataFrame,
    archive_dir: str,
    file_bytes: int = FILE_BYTES,
    min_ranges: int = 16,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one WARC record, dated ``date``, per row of ``page_id``, ``url`` and ``html``. Returns the manifest.

    Among pages with identical payloads, the one with the largest id becomes a response record and the rest become
    revisit records. Null ids rank lowest. Rows tied for the largest id, such as duplicates, are all responses. Null
    html becomes an empty payload, a null URL becomes ``about:blank``, and other columns are ignored. A file exceeds
    ``file_bytes`` only if a single record does not fit. Empty input produces an empty manifest.

    Executors access ``archive_dir`` through ``pyarrow.fs``. It must not contain a committed archive, but an
    interrupted write can safely be retried.
    """
    spark = pages.sparkSession
    archive_dir = storage.qualify_path(spark, archive_dir)
    if storage.exists(spark, f"{archive_dir}/manifest"):
        raise WarcError(f"{archive_dir} holds an archive already.")
    storage.make_folder(spark, archive_dir)

    prepared = _prepare_pages(pages)
    metadata = settle(prepared.drop("payload", "sha1"), "page-catalogue")
    boundaries = _compute_range_boundaries(
        metadata, _FILES_PER_RANGE * file_bytes, min_ranges
    )
    records = _deduplicate_payloads(prepared, metadata).withColumn(
        "range", _range_partition_id(F.col("sort_key"), boundaries)
    )

    def write_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + _ROW_BATCH_SIZE]
            for batch in batches
            for i in range(0, len(batch), _ROW_BATCH_SIZE)
        )
        for range_id, range_pages in groupby(
            (page for chunk in chunks for page in chunk.to_pylist()),
            itemgetter("range"),
        ):
            formatted = (format_record(page, date) for page in range_pages)
            entries = write_rolling_files(
                formatted, archive_dir, f"pages-{range_id:06d}", file_bytes, date
            )
            yield pa.RecordBatch.from_pylist(list(entries), _MANIFEST_SCHEMA)

    sorted_records = records.repartitionById(
        len(boundaries) + 1, "range"
    ).sortWithinPartitions("sort_key", "sha256")
    staging_path = f"{archive_dir}/_manifest-{uuid.uuid4().hex}"
    sorted_records.drop("sort_key", "sha256").mapInArrow(
        write_ranges, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.json(staging_path)
    storage.rename(spark, staging_path, f"{archive_dir}/manifest")
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each committed ``file`` with its ``n_bytes``, ``n_records`` and ``sha256``. Names sort in record order."""
    if not storage.exists(spark, f"{archive_dir}/manifest"):
        raise WarcError(f"{archive_dir} holds no committed archive.")
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        f"{archive_dir}/manifest", mode="FAILFAST"
    )


def read_warc(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per page record, including its ``file`` and ``offset``. Corrupt data raises an error.

    A revisit record has no ``payload``, but its ``payload_bytes`` and ``payload_digest`` describe the full payload.
    """
    archive_dir = storage.qualify_path(spark, archive_dir)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages, n_bytes = [], 0
        for page in (
            page
            for batch in batches
            for entry in batch.to_pylist()
            for page in read_file(archive_dir, entry)
        ):
            pages.append(page)
            n_bytes += _HEADER_BYTES + page["payload_bytes"]
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pages, _RECORD_SCHEMA)
                pages, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pages, _RECORD_SCHEMA)

    manifest = read_manifest(spark, archive_dir)
    partitioned_by_file = manifest.repartitionByRange(max(1, manifest.count()), "file")
    return partitioned_by_file.mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))


def _prepare_pages(pages: DataFrame) -> DataFrame:
    page_id = F.col("page_id").cast("bigint")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    # Flip the sign bit so that the hex ids sort lexicographically in numeric order.
    sortable_id = F.lpad(F.hex(page_id.bitwiseXOR(-(2**63))), 16, "0")
    return pages.select(
        page_id,
        "url",
        F.concat_ws("\t", F.coalesce("url", F.lit("")), sortable_id).alias("sort_key"),
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        # Deduplicate on SHA-256 rather than the WARC digest, since SHA-1 collisions can be crafted.
        F.unhex(F.sha2(payload, 256)).alias("sha256"),
    )


def _deduplicate_payloads(pages: DataFrame, metadata: DataFrame) -> DataFrame:
    """Set ``original`` on each revisit record and null out its payload, keeping duplicate payloads out of the sort."""
    original = F.max(F.struct("page_id", "url")).alias("original")
    payload_groups = metadata.groupBy("sha256").agg(original, F.count("*").alias("n"))
    originals = settle(payload_groups.where("n > 1").drop("n"), "originals")
    is_revisit = (
        ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
        & F.col("original").isNotNull()
    )
    return join_many_to_one(pages, originals, ["sha256"], traffic=metadata).withColumns(
        {
            "original": F.when(is_revisit, F.col("original")),
            "payload": F.when(~is_revisit, F.col("payload")),
        }
    )


def _compute_range_boundaries(
    metadata: DataFrame, range_bytes: int, min_ranges: int
) -> list[str]:
    """Return the sort keys that divide the records into ranges of similar size.

    Spark's range partitioner samples randomly. This samples deterministically by hash, weighted by record size.
    """
    record_bytes = F.col("payload_bytes").cast("bigint") + _HEADER_BYTES
    total_bytes = metadata.agg(F.sum(record_bytes)).first()[0] or 0
    bytes_per_sample = max(
        1,
        total_bytes
        // (_SAMPLES_PER_RANGE * max(min_ranges, math.ceil(total_bytes / range_bytes))),
    )
    sample = (
        metadata.where(
            F.pmod(F.xxhash64("sort_key"), F.lit(bytes_per_sample)) < record_bytes
        )
        .select("sort_key")
        .distinct()
    )
    return sorted(row.sort_key for row in sample.collect())[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _range_partition_id(key: Column, boundaries: list[str]) -> Column:
    """Count the boundaries less than or equal to ``key`` using binary search."""
    boundary_array = collection_literal(boundaries, "array<string>")
    steps = collection_literal(
        [2**bit for bit in reversed(range(len(boundaries).bit_length()))], "array<int>"
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
