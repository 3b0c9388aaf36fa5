"""Test helpers for building small inputs and comparing results as multisets."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from markroute.sources.feeds import read_file_stream
from markroute.sources.schemas import TABLE_SCHEMAS

START = datetime(2025, 3, 3)

SCALE = {
    0: "No grade",
    1: "Dissatisfied",
    2: "Somewhat dissatisfied",
    3: "Neutral",
    4: "Somewhat happy",
    5: "Happy",
    6: "Beyond the scale",
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
}


@contextmanager
def standard_error_to(path: Path) -> Iterator[None]:
    """Redirect stderr to ``path``. Processes started inside the block keep writing there after it exits."""
    original_stderr_fd = os.dup(2)
    try:
        with open(path, "ab") as file:
            os.dup2(file.fileno(), 2)
        yield
    finally:
        os.dup2(original_stderr_fd, 2)
        os.close(original_stderr_fd)


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(folder: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every grade table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_message(
    message_id: int,
    payload: str | None,
    offset_minutes: float = 0,
    respondent_id: int | None = 1,
) -> tuple:
    """Build a message row that was graded and published ``offset_minutes`` after ``START``."""
    timestamp = START + timedelta(minutes=offset_minutes)
    return (message_id, timestamp, payload, timestamp, respondent_id, 1, "app")


def make_messages(*payloads: str | None, first_id: int = 1) -> list[tuple]:
    return [
        make_message(message_id, payload, message_id)
        for message_id, payload in enumerate(payloads, first_id)
    ]


def create_messages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, TABLE_SCHEMAS["grade_messages"])


class FileStreamInput:
    """Input directory for a file stream in tests. Each file written to it becomes one micro-batch."""

    def __init__(
        self, spark: SparkSession, folder: Path, table: str = "grade_messages"
    ):
        self.spark = spark
        self.folder = folder
        self.schema = TABLE_SCHEMAS[table]
        folder.mkdir()

    def deliver(self, rows: Iterable[tuple]) -> None:
        filename = f"{len(list(self.folder.iterdir())):04d}.parquet"
        pq.write_table(
            create_arrow_table(rows, self.schema), self.folder / f"_{filename}"
        )
        (self.folder / f"_{filename}").rename(self.folder / filename)

    def stream(self) -> DataFrame:
        return read_file_stream(
            self.spark, str(self.folder), self.schema, maxFilesPerTrigger="1"
        )


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return rows as a multiset of tuples, or of scalars for a single-column DataFrame."""
    if isinstance(rows, DataFrame):
        return Counter(tuple(row) if len(row) > 1 else row[0] for row in rows.collect())
    return Counter(rows)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """The result has the columns, types and rows that the SQL gives over the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        connection.register("actual", result_df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {sql}")
        actual, expected = connection.sql("FROM actual"), connection.sql(
            "FROM expected"
        )
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        extra = connection.sql(
            "FROM actual EXCEPT ALL FROM expected LIMIT 5"
        ).fetchall()
        missing = connection.sql(
            "FROM expected EXCEPT ALL FROM actual LIMIT 5"
        ).fetchall()
    assert not extra and not missing, f"extra rows: {extra}; missing rows: {missing}"


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether any operator in the physical plan sends rows to a Python worker."""
    return bool(
        re.search(
            "EvalPython|InPandas|InArrow",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )


@contextmanager
def records_read_by_tasks(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list, populated on exit, of how many records each task in the block read from files or a cache."""
    spark_context = spark.sparkContext._jsc.sc()
    records_read = []
    (event_log,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    spark_context.listenerBus().waitUntilEmpty()
    with event_log.open("rb") as events:
        events.seek(0, os.SEEK_END)
        yield records_read
        spark_context.listenerBus().waitUntilEmpty()
        records_read += map(
            int,
            re.findall(
                rb'"Input Metrics":\{"Bytes Read":\d+,"Records Read":(\d+)',
                events.read(),
            ),
        )
