"""Tests for running jobs through the command-line interface."""

import os
import shutil
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

import markroute
from markroute.cli import JOBS, build_parser, run_job
from markroute.operators.lookup import InvalidLookupError
from markroute.plans.grades import DISTINCT_SCHEMA, EXACTLY_ONCE_SCHEMA, HIGH, LOW
from markroute.plans.routing import MERGED_SCHEMA
from markroute.queries import batches, live_tables, lookups, reports
from markroute.sources.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS
from tests.support import (
    START,
    create_arrow_table,
    assert_matches_sql,
    to_multiset,
    create_df,
    make_message,
    make_messages,
    write_tables,
)


@pytest.fixture
def run(spark):
    return lambda command: run_job(spark, build_parser().parse_args(command.split()))


def test_text_feed_is_routed_and_logged_in_subprocess(tmp_path, scale):
    for name in ("feed", "low", "high"):
        (tmp_path / name).mkdir()
    (tmp_path / "feed" / "a.txt").write_text("1\n5\n5\nfive\n")
    for name in ("low", "high"):
        pq.write_table(
            create_arrow_table([("earlier",)], "mark string"),
            tmp_path / name / "earlier.parquet",
        )

    command = f"route --feed ./feed --feed-format text --scale {scale} --low ./low --high ./high --checkpoint ./saved"
    result = subprocess.run(
        [sys.executable, "-m", "markroute", *command.split()],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": str(Path(markroute.__file__).parents[1])},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr
    assert (
        result.stderr.count('INFO markroute.rows: The customer was "Happy" :)\n') == 2
    )
    assert to_multiset(
        pq.read_table(tmp_path / "low")["mark"].to_pylist()
    ) == to_multiset(["earlier", "Dissatisfied"])
    assert to_multiset(
        pq.read_table(tmp_path / "high")["mark"].to_pylist()
    ) == to_multiset(["earlier", "Happy", "Happy"])


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_decode_accepts_literal_marks(run, logged):
    run("decode --values 2 2 4")
    assert logged() == [
        "This is the output: null",
        "This is the output: two",
        "This is the output: two",
    ]


@pytest.mark.parametrize(
    "command",
    [
        "parse --messages {0}/grade_messages.parquet",
        "entries --scale {0}/outlet_scales.parquet",
        "preview --messages {0}/grade_messages.parquet --scale {0}/mark_scale.parquet",
    ],
)
def test_inspection_job_shows_rows_or_raises_in_strict_mode(
    run, odd_dir, command, capsys
):
    run(command.format(odd_dir))
    assert "only showing top 20 rows" in capsys.readouterr().out
    with pytest.raises(SparkRuntimeException, match="USER_RAISED"):
        run(command.format(odd_dir) + " --strict")


def test_route_supports_exactly_once_with_scale_refresh(run, sandbox, inbox, scale):
    tables = sandbox.empty_tables([LOW, HIGH], EXACTLY_ONCE_SCHEMA)
    inbox.deliver(make_messages("3", "5"))
    run(
        f"route --feed {inbox.folder} --scale {scale} --low {tables[LOW]} --high {tables[HIGH]} "
        f"--checkpoint {sandbox.checkpoint} --exactly-once --refresh-minutes 5 --quiet"
    )
    assert to_multiset(
        sandbox.read_branches(tables).select("message_id", "mark")
    ) == to_multiset([(1, "Neutral"), (2, "Happy")])


@pytest.mark.parametrize(
    "job, schema, layout, copies",
    [
        ("route-distinct", DISTINCT_SCHEMA, "publish_day", 1),
        ("route --exactly-once --log-share 1 0", EXACTLY_ONCE_SCHEMA, None, 2),
    ],
    ids=["distinct", "exactly once"],
)
def test_connector_field_mapping_supplies_required_id_and_timestamp(
    run, sandbox, scale, job, schema, layout, copies
):
    tables = sandbox.empty_tables([LOW, HIGH], schema, layout)
    feed_args = (
        "--feed ticks --feed-format rate-micro-batch --feed-option rowsPerBatch=12"
    )
    field_args = (
        "--feed-field id=value%6 --feed-field body=value%6 --feed-field time=timestamp"
    )
    sink_args = (
        f"--low {tables[LOW]} --high {tables[HIGH]} --checkpoint {sandbox.checkpoint}"
    )
    run(f"{job} {feed_args} {field_args} --scale {scale} {sink_args}")
    expected = [(LOW, 1), (LOW, 2), (LOW, 3), (HIGH, 4), (HIGH, 5)]
    assert to_multiset(
        sandbox.read_branches(tables).select("route", "message_id")
    ) == to_multiset(expected * copies)


def test_archive_table_accepts_appends_after_rebuild_and_erase(
    run, spark, sandbox, inbox, scale, capsys
):
    schema = f"{MESSAGE_SCHEMA}, writer_id string, batch_id bigint, publish_day date"
    archive = sandbox.empty_table(schema, "publish_day")
    tables = sandbox.empty_tables(
        [LOW, HIGH], TABLE_SCHEMAS["routed_low"], "publish_day"
    )
    table_args = f"--archive {archive} --low {tables[LOW]} --high {tables[HIGH]}"
    inbox.deliver(
        [make_message(1, "1", respondent_id=7), make_message(2, "5", respondent_id=8)]
    )
    run(
        f"archive --feed {inbox.folder} --output {archive} --checkpoint {sandbox.checkpoint}"
    )
    run(
        f"rebuild {table_args} --scale {scale} --first-day 2025-03-03 --last-day 2025-03-04"
    )
    run(
        f"erase {table_args} --accounts {sandbox.table_of(create_df(spark, [(7,)], 'respondent_id bigint'))}"
    )
    for folder in capsys.readouterr().out.split():
        shutil.rmtree(folder.removeprefix("file:"))

    inbox.deliver([make_message(3, "2", respondent_id=9)])
    run(
        f"archive --feed {inbox.folder} --output {archive} --checkpoint {sandbox.checkpoint}"
    )
    assert to_multiset(sandbox.read(archive).select("message_id")) == to_multiset(
        [2, 3]
    )
    assert to_multiset(
        sandbox.read_branches(tables).select("route", "message_id", "mark")
    ) == to_multiset([(HIGH, 2, "Happy")])
    files = Path(sandbox.folder.removeprefix("file:")).glob("*/publish_day=*/*.parquet")
    assert {
        message_id
        for file in files
        for message_id in pq.ParquetFile(file).read()["message_id"].to_pylist()
    } == {2, 3}


def test_merge_loads_time_range_from_archive(run, sandbox, inbox, scale, tmp_path):
    tables = sandbox.empty_tables([LOW, HIGH], MERGED_SCHEMA, "publish_day")
    inbox.deliver(make_messages("1", "2", "5", "4"))
    run(
        f"archive --feed {inbox.folder} --output {tmp_path}/archive --checkpoint {sandbox.checkpoint}"
    )
    run(
        f"merge --messages {tmp_path}/archive --scale {scale} --low {tables[LOW]} --high {tables[HIGH]} "
        "--run-number 7 --start 2025-03-03T00:02 --end 2025-03-03T01:04+01:00"
    )
    assert to_multiset(
        sandbox.read_branches(tables).select("message_id", "run_number")
    ) == to_multiset([(2, 7), (3, 7)])


def test_query_and_job_handle_scale_key_overflow_consistently(
    run, spark, sandbox, tmp_path
):
    folder = write_tables(
        tmp_path,
        {
            "grade_messages": make_messages("2"),
            "mark_scale": [(2, "Poor"), (2**32 + 2, "Wide")],
        },
    )
    input_args = f"--messages {folder}/grade_messages.parquet --scale {folder}/mark_scale.parquet"
    tables = sandbox.empty_tables([LOW, HIGH], MERGED_SCHEMA, "publish_day")
    run(f"merge {input_args} --low {tables[LOW]} --high {tables[HIGH]} --run-number 1")
    query_df = batches.incremental_route_merge(spark, folder)
    assert (
        to_multiset(sandbox.read_branches(tables).select(query_df.columns))
        == to_multiset(query_df)
        == to_multiset([(1, LOW, "Poor", 1)])
    )

    for preview in (
        lambda: run(f"preview {input_args}"),
        lambda: batches.batch_route_messages(spark, folder),
    ):
        with pytest.raises(InvalidLookupError, match="key_overflow"):
            preview()
    run(f"preview {input_args} --skip-wide-marks")


def test_reconcile_counts_missing_and_duplicate_rows_separately(
    run, spark, sandbox, inbox, tmp_path
):
    inbox.deliver(make_messages("1", "2", "5", "x"))
    low, high = (
        sandbox.table_of(create_df(spark, zip(ids), "message_id bigint"))
        for ids in ([1, 1], [3, 2])
    )
    run(
        f"reconcile --messages {inbox.folder} --low {low} --high {high} --output {tmp_path}/out"
    )
    expected = [
        (LOW, START.date(), 2, 2, 1, 1),
        (HIGH, START.date(), 1, 1, 0, 0),
        (HIGH, None, 0, 1, 0, 1),
    ]
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out")) == to_multiset(expected)


def test_split_evaluates_conditions_in_order(run, sandbox, inbox):
    tables = sandbox.empty_tables(["first", "low", "unmatched"], MESSAGE_SCHEMA)
    inbox.deliver(make_messages("1", "2", "x"))
    destinations = " ".join(f"{name}={table}" for name, table in tables.items())
    conditions = "first=message_id=1 low=mark<4"
    run(
        f"split --feed {inbox.folder} --when {conditions} --to {destinations} --checkpoint {sandbox.checkpoint}"
    )
    result_df = sandbox.read_branches(tables).select("route", "payload")
    assert to_multiset(result_df) == to_multiset(
        [("first", "1"), ("low", "2"), ("unmatched", "x")]
    )


def test_stream_resumes_after_deleting_directories_superseded_by_compaction(
    run, spark, inbox, scale, tmp_path, capsys
):
    live_table_args = f"--table latest --folder {tmp_path}/live"
    for i, mark in enumerate("1243"):
        inbox.deliver(make_messages(mark, first_id=i % 3))
        run(f"watch {live_table_args} --feed {inbox.folder} --scale {scale}")
        run(f"compact {live_table_args}")
        superseded_folders = capsys.readouterr().out.split()
        for folder in superseded_folders:
            shutil.rmtree(folder)
    assert superseded_folders
    run(f"export {live_table_args} --output {tmp_path}/out")
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/out").select("mark")
    ) == to_multiset([4])


def test_backfill_reroute_and_relabel_update_destinations(run, spark, sandbox, scale):
    low = sandbox.table_of(create_df(spark, [("Happy",)], "mark string"))
    high = sandbox.empty_table("mark string")
    marks_table = sandbox.table_of(create_df(spark, [(3,), (5,), (6,)], "mark int"))
    edits_table = sandbox.table_of(
        create_df(spark, [(1, START, 5, "Delighted")], TABLE_SCHEMAS["scale_edits"])
    )
    for job in (
        f"backfill --marks {marks_table}",
        "reroute --revision first",
        f"relabel --edits {edits_table} --revision second",
    ):
        run(f"{job} --scale {scale} --low {low} --high {high}")
    assert (to_multiset(sandbox.read(low)), to_multiset(sandbox.read(high))) == (
        to_multiset(["Neutral"]),
        to_multiset(["Delighted"] * 2),
    )


def test_export_writes_live_table_built_by_watch(run, spark, odd_dir, tmp_path):
    watch_command = f"watch --table latest --feed {odd_dir}/grade_messages.parquet --folder {tmp_path}/live"
    with pytest.raises(SystemExit, match="needs --scale"):
        run(watch_command)
    run(f"{watch_command} --scale {odd_dir}/mark_scale.parquet")
    run(f"export --table latest --folder {tmp_path}/live --output {tmp_path}/out")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), live_tables.LATEST_MARKS_SQL, odd_dir
    )


def test_upsert_persists_lookup_between_runs(run, spark, odd_dir, tmp_path):
    run(
        f"upsert --folder {tmp_path}/segments --respondents {odd_dir}/respondents.parquet"
    )
    run(
        f"upsert --folder {tmp_path}/segments --edits {odd_dir}/respondent_edits.parquet"
    )
    run(f"upsert --folder {tmp_path}/segments --compact --output {tmp_path}/out")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), lookups.CURRENT_SEGMENTS_SQL, odd_dir
    )


def test_report_writes_to_output_path(run, spark, odd_dir, tmp_path):
    run(f"report --name route_reconciliation --data {odd_dir} --output {tmp_path}/out")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), reports.DELIVERIES_PER_DAY_SQL, odd_dir
    )
