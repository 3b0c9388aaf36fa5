"""Tests for inline rows, table scans and message feeds."""

import json
import os
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from markroute.queries.dataset import run_stream_to_completion
from markroute.sources.feeds import (
    RecordFields,
    as_messages,
    connector_stream,
    open_feed,
)
from markroute.sources.inline import inline_rows
from markroute.sources.tables import table_scan
from markroute.streaming.archive import read_archive, start_archive
from tests.odd_data import make_edge_case_messages
from tests.support import START, to_multiset, create_df, make_messages


def test_inline_rows_preserves_duplicates_and_nulls(spark):
    assert to_multiset(inline_rows(spark, [1, 1, None, 3])) == to_multiset(
        [1, 1, None, 3]
    )
    assert inline_rows(spark, []).dtypes == [("mark", "int")]


def test_table_scan_reads_by_name_or_path(spark, sandbox, tmp_path):
    df = create_df(spark, [(1, "a"), (2, None)], "mark bigint, label string")
    df.write.orc(f"{tmp_path}/labels")
    assert to_multiset(
        table_scan(spark, f"{tmp_path}/labels", format="orc")
    ) == to_multiset(df)
    assert to_multiset(table_scan(spark, sandbox.table_of(df))) == to_multiset(df)


def test_table_scan_includes_rows_inserted_by_another_session(spark, sandbox):
    table = sandbox.table_of(spark.range(2))
    assert table_scan(spark, table).count() == 2
    spark.newSession().range(3).write.insertInto(table)
    assert table_scan(spark, table).count() == 5


def test_text_feed_reads_one_message_per_line(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("4\n4\n\n 5\r\n٣".encode())
    assert to_multiset(
        run_stream_to_completion(open_feed(spark, str(tmp_path), "text"))
    ) == to_multiset(["4", "4", "", " 5", "٣"])


def test_json_feed_uses_declared_schema(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        json.dumps({"payload": "4", "message_id": 1, "publish_time": START.isoformat()})
    )
    assert to_multiset(
        run_stream_to_completion(open_feed(spark, str(tmp_path), "json"))
    ) == to_multiset([(1, START, "4", None, None, None, None)])


def test_connector_stream_maps_record_body_to_payload(spark):
    stream_df = connector_stream(
        spark, "rate-micro-batch", keep=["timestamp"], rowsPerBatch="3"
    )
    assert stream_df.dtypes == [("timestamp", "timestamp"), ("payload", "string")]
    assert to_multiset(
        run_stream_to_completion(stream_df).select("payload")
    ) == to_multiset(["0", "1", "2"])


def test_stored_broker_records_are_mapped_to_message_schema(spark, tmp_path):
    # Synthetic record with binary headers, timestamped in the session time zone's ambiguous DST hour.
    headers = {
        "outlet_id": "7",
        "respondent_id": "nobody",
        "channel": " App",
        "graded_at": "2025-03-09T02:30:00",
    }
    headers_sql = ", ".join(
        f"named_struct('key', '{key}', 'value', binary('{value}'))"
        for key, value in headers.items()
    )
    records_df = spark.sql(
        "SELECT 2 AS shard, 5L AS position, TIMESTAMP '2025-11-02 06:30:00.000001Z' AS at, binary('٣') AS value, "
        f"array({headers_sql}) AS headers"
    )
    records_df.write.parquet(f"{tmp_path}/records")
    fields = RecordFields(id="1000 * shard + position", time="at", attributes="headers")
    expected = (
        2005,
        datetime(2025, 11, 2, 6, 30, 0, 1),
        "٣",
        datetime(2025, 3, 9, 2, 30),
        None,
        7,
        " App",
    )
    (actual,) = (
        run_stream_to_completion(open_feed(spark, f"{tmp_path}/records", fields=fields))
        .toArrow()
        .to_pylist()
    )
    assert tuple(actual.values()) == expected
    with pytest.raises(SparkRuntimeException, match="no 64-bit integer"):
        as_messages(records_df, RecordFields(id="'first'")).collect()


def test_archive_preserves_all_messages_across_restarts(spark, inbox, tmp_path):
    messages = make_edge_case_messages(count=200)
    for batch in (messages[:150], messages[150:], []):
        inbox.deliver(batch)
        start_archive(
            inbox.stream(), f"{tmp_path}/archive", f"{tmp_path}/checkpoint"
        ).awaitTermination()

    archived_df = read_archive(spark, f"{tmp_path}/archive")
    assert to_multiset(archived_df) == to_multiset(
        (*row, row[1].date()) for row in messages
    )
    assert (tmp_path / "archive" / "publish_day=2025-03-14").is_dir()
    assert to_multiset(
        run_stream_to_completion(open_feed(spark, f"{tmp_path}/archive"))
    ) == to_multiset(messages)


def test_new_file_with_old_modification_time_is_ingested(spark, inbox, tmp_path):
    def run_archive():
        start_archive(
            inbox.stream(), f"{tmp_path}/archive", f"{tmp_path}/checkpoint"
        ).awaitTermination()

    inbox.deliver(make_messages("1"))
    run_archive()
    inbox.deliver(make_messages("2"))
    os.utime(inbox.folder / "0001.parquet", (10**9, 10**9))
    run_archive()
    assert to_multiset(
        read_archive(spark, f"{tmp_path}/archive").select("payload")
    ) == to_multiset(["1", "2"])
