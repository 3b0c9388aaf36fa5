"""Streaming sources. Every message feed has a string column ``payload`` that holds the message body."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from markroute.functions.times import to_utc_ntz
from markroute.session import get_shuffle_partitions
from markroute.sources.schemas import MESSAGE_SCHEMA
from markroute.storage import is_file

BATCH_BYTES_PER_TASK = 128 * 2**20
MESSAGE_FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")

_SENDER_COLUMNS = ("graded_at", "respondent_id", "outlet_id", "channel")


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream the files in a folder, or a single file, with an explicit schema.

    Unless the options set a micro-batch limit, a backlog is split into batches sized to the cluster's parallelism.
    """
    options = {name.lower(): value for name, value in options.items()}
    if "maxfilespertrigger" not in options:
        n_tasks = max(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        )
        options.setdefault("maxbytespertrigger", str(BATCH_BYTES_PER_TASK * n_tasks))
    # By default, Spark skips files modified over a week before the newest one, even if they have only just arrived.
    options.setdefault("maxfileage", "36500d")
    if is_file(spark, path):
        # The file source requires a folder or a glob, so pass a single file as a glob that matches only that file.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return spark.readStream.load(path, format=format, schema=schema, **options)


def message_stream(
    spark: SparkSession, path: str, *, format: str = "parquet", **options: str
) -> DataFrame:
    """Stream complete grade messages, one row per delivery. Partition columns outside the schema are dropped."""
    return read_file_stream(spark, path, MESSAGE_SCHEMA, format=format, **options).to(
        StructType.fromDDL(MESSAGE_SCHEMA)
    )


def text_stream(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream UTF-8 text files in which each line is the body of one message."""
    return read_file_stream(spark, path, "payload string", format="text", **options)


@dataclass(frozen=True)
class RecordFields:
    """The mapping from a broker record to message fields. Each value is a column name or an SQL expression.

    ``body`` is a string or UTF-8 bytes. ``id`` is an integer or its decimal string, and is stable across
    redeliveries. ``time`` is when the broker accepted the message. ``attributes`` is a map or an array of
    key/value pairs.
    """

    body: str = "value"
    id: str | None = None
    time: str | None = None
    attributes: str | None = None


PAYLOAD_ONLY = RecordFields()


def as_messages(
    records_df: DataFrame, fields: RecordFields, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert streaming or batch broker records to messages, passing through the columns in ``keep``.

    Only the columns mapped by ``fields`` are added. With all four fields set, the result has the full message schema
    and works with every job: ``graded_at``, ``respondent_id``, ``outlet_id`` and ``channel`` come from the attributes
    of the same names, and are null if missing or malformed. A record with a null or invalid id fails the job.
    """
    columns = {"payload": F.expr(fields.body).cast("string")}
    if fields.id:
        id_text = F.expr(fields.id).cast("string")
        error_message = F.format_string(
            "A record's id is no 64-bit integer: %s", id_text
        )
        columns["message_id"] = F.coalesce(
            id_text.try_cast("bigint"), F.raise_error(error_message)
        )
    if fields.time:
        time = F.expr(fields.time)
        needs_utc_conversion = records_df.select(time).dtypes[0][1] != "timestamp_ntz"
        columns["publish_time"] = to_utc_ntz(time) if needs_utc_conversion else time
    schema = StructType.fromDDL(MESSAGE_SCHEMA)
    if fields.attributes:
        attributes = F.expr(fields.attributes)
        pairs = (
            F.map_entries(attributes)
            if records_df.select(attributes).dtypes[0][1].startswith("map")
            else attributes
        )
        columns |= {
            name: _get_attribute(pairs, name).try_cast(schema[name].dataType)
            for name in _SENDER_COLUMNS
        }
    return records_df.select(
        *keep, *(columns[name].alias(name) for name in schema.names if name in columns)
    )


def _get_attribute(pairs: Column, name: str) -> Column:
    """Return the last value for the key ``name``, cast to string."""
    return F.try_element_at(
        F.filter(pairs, lambda pair: pair["key"] == name), F.lit(-1)
    )["value"].cast("string")


def connector_stream(
    spark: SparkSession,
    format: str,
    fields: RecordFields = PAYLOAD_ONLY,
    *,
    keep: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Stream messages from an installed connector that defines its own schema; see :func:`as_messages`."""
    return as_messages(spark.readStream.load(format=format, **options), fields, keep)


def open_feed(
    spark: SparkSession,
    source: str,
    format: str = "parquet",
    fields: RecordFields | None = None,
    **options: str,
) -> DataFrame:
    """Stream messages using the reader for ``format``. ``source`` is a path, or a topic to subscribe to.

    Files are read as messages unless ``fields`` is given. In that case they are read as broker records,
    and the schema is inferred from the existing files.
    """
    if format == "text":
        return text_stream(spark, source, **options)
    if format not in MESSAGE_FILE_FORMATS:
        return connector_stream(
            spark, format, fields or PAYLOAD_ONLY, subscribe=source, **options
        )
    if fields is None:
        return message_stream(spark, source, format=format, **options)
    schema = spark.read.load(source, format=format, **options).schema.toDDL()
    return as_messages(
        read_file_stream(spark, source, schema, format=format, **options), fields
    )
