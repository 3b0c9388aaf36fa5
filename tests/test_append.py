"""Tests for appends to existing tables, fan-out writes and table rewrites."""

import contextlib
import shutil
from datetime import date
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from markroute.operators.joins import estimate_size_bytes
from markroute.plans import upkeep
from markroute.session import session_settings
from markroute.sinks.append import DestinationError, append_existing, open_table
from markroute.sinks.days import MAX_LOCATED_ROWS
from markroute.sinks.destinations import (
    Destination,
    DistinctDestination,
    ExactlyOnceDestination,
    Load,
)
from markroute.sinks.fan_out import routed_append, write_branches
from markroute.sinks.rewrite import replace_rows, list_superseded_folders
from markroute.sources.schemas import TABLE_SCHEMAS
from markroute.sources.tables import table_scan
from markroute.storage import materialize, new_scratch_path
from tests.support import START, to_multiset, create_df, records_read_by_tasks

SCHEMA = "id bigint, label string"
DATED_SCHEMA = f"{SCHEMA}, day date"


@pytest.fixture(params=["catalog", "folder"])
def table_of(request, spark, sandbox):
    """Return a factory that creates a catalog table or a Parquet directory from the given rows."""

    def create_table(rows, schema=SCHEMA):
        df = create_df(spark, rows, schema).coalesce(1)
        if request.param == "catalog":
            return sandbox.table_of(df)
        path = new_scratch_path(spark, "table")
        df.write.parquet(path)
        return path

    return create_table


def get_table_location(spark, table):
    return Path(
        urlparse(
            open_table(spark, table, table_scan(spark, table).schema).location
        ).path
    )


def test_append_matches_columns_by_name_and_preserves_existing_rows(spark, table_of):
    table = table_of([("old", "a")], "first string, second string")
    append_existing(
        create_df(spark, [("b", "new")] * 2, "SECOND string, first string"), table
    )
    assert to_multiset(table_scan(spark, table)) == to_multiset(
        [("old", "a"), ("new", "b"), ("new", "b")]
    )


def test_append_rejects_schema_mismatch(spark, table_of):
    table = table_of([(1, "old")])
    df = create_df(spark, [(2, "new")], SCHEMA)
    for mismatched_df in (
        df.drop("label"),
        df.withColumn("extra", F.lit(1)),
        df.withColumnRenamed("label", "name"),
        df.withColumn("id", df.id.cast("int")),
    ):
        with pytest.raises(DestinationError, match="has the columns"):
            append_existing(mismatched_df, table)
    assert to_multiset(table_scan(spark, table)) == to_multiset([(1, "old")])


def test_append_does_not_create_missing_table(spark, tmp_path):
    for table in (
        "no_such_table",
        "no_such_database.table",
        f"{tmp_path}/missing",
        str(tmp_path),
    ):
        with pytest.raises(DestinationError, match="does not exist"):
            append_existing(spark.range(1), table)
    assert not spark.catalog.tableExists("no_such_table")
    assert list(tmp_path.iterdir()) == []


def test_append_rejects_view_and_streaming_file_sink_directory(spark, tmp_path):
    spark.range(1).createOrReplaceTempView("only_a_view")
    with pytest.raises(DestinationError, match="is a view"):
        append_existing(spark.range(1), "only_a_view")
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(DestinationError, match="streaming file sink"):
        append_existing(spark.range(1), str(tmp_path))


def test_append_preserves_partition_layout(spark, tmp_path):
    create_df(spark, [(1, "a")], SCHEMA).write.parquet(
        f"{tmp_path}/table", partitionBy="label"
    )
    append_existing(create_df(spark, [(2, "a"), (3, "b")], SCHEMA), f"{tmp_path}/table")
    assert to_multiset(table_scan(spark, f"{tmp_path}/table")) == to_multiset(
        [(1, "a"), (2, "a"), (3, "b")]
    )
    assert (tmp_path / "table" / "label=b").is_dir()


def test_append_does_not_commit_orphaned_files_from_crashed_writer(spark, table_of):
    table = table_of([(1, "old")])
    table_dir = get_table_location(spark, table)
    (data_file,) = table_dir.glob("*.parquet")
    attempt_name_udf = F.udf(
        lambda: next((table_dir / "_temporary").iterdir()).name, "string"
    )
    append_existing(spark.range(2, 3).withColumn("label", attempt_name_udf()), table)

    for attempt in ("0", table_scan(spark, table).filter("id = 2").first().label):
        committed_task_dir = (
            table_dir / "_temporary" / attempt / "task_202503030000_0001_m_000000"
        )
        committed_task_dir.mkdir(parents=True)
        shutil.copy(data_file, committed_task_dir / f"part-{attempt}.parquet")
    append_existing(create_df(spark, [(3, "new")], SCHEMA), table)
    assert to_multiset(table_scan(spark, table).select("id")) == to_multiset([1, 2, 3])


def test_fan_out_writes_each_branch_to_its_table(spark, table_of):
    routed_df = create_df(
        spark,
        [(1, "x", "a"), (1, "x", "a"), (2, "y", "b"), (3, "z", "other")],
        f"{SCHEMA}, route string",
    )
    tables = {name: table_of([], "mark string") for name in "abc"}
    row_counts = routed_append(
        routed_df,
        {name: Destination(table, {"mark": "label"}) for name, table in tables.items()},
    )
    assert row_counts == {"a": 2, "b": 1, "c": 0}
    assert [to_multiset(table_scan(spark, table)) for table in tables.values()] == [
        to_multiset("xx"),
        to_multiset("y"),
        to_multiset([]),
    ]


@pytest.mark.parametrize(
    "write",
    [routed_append, partial(write_branches, load=Load())],
    ids=["batch", "micro-batch"],
)
def test_small_branch_writes_few_files_without_losing_read_parallelism(
    spark, table_of, write
):
    routed_df = spark.range(0, 4_000_000, 1, 64).selectExpr(
        "'x' AS label", "if(id % 10000 = 0, 'rare', 'usual') AS route"
    )
    tables = {name: table_of([], "label string") for name in ("rare", "usual")}
    with records_read_by_tasks(spark) as records_read:
        row_counts = write(
            routed_df,
            {name: Destination(table, ["label"]) for name, table in tables.items()},
        )
    assert row_counts == {"rare": 400, "usual": 3_999_600}
    assert max(records_read) < sum(records_read) / 6
    assert len(list(get_table_location(spark, tables["rare"]).glob("*.parquet"))) == 2


def test_fan_out_skips_caching_for_batch_writes_and_many_branches(
    spark, sandbox, monkeypatch
):
    routes = ["", "a/b", "A/B", "x" * 300, *"012345"]
    routed_df = create_df(spark, zip(routes), "route string")
    tables = sandbox.empty_tables(routes, "name string")
    destinations = {
        name: Destination(table, {"name": "route"}) for name, table in tables.items()
    }
    monkeypatch.setattr(type(routed_df), "persist", None)
    routed_append(routed_df, {"": destinations[""]})
    write_branches(routed_df, destinations, Load())
    assert to_multiset(sandbox.read_branches(tables)) == to_multiset(
        (name, name) for name in ["", *routes]
    )


def test_task_retry_after_partial_write_does_not_duplicate_rows(spark, table_of):
    @F.udf("string")
    def label_or_fail(row_id):
        if row_id == 29_000 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")
        return str(TaskContext.get().attemptNumber())

    table = table_of([])
    append_existing(
        spark.range(0, 30_000, 1, 2).withColumn("label", label_or_fail("id")), table
    )
    assert to_multiset(table_scan(spark, table)) == to_multiset(
        (row_id, str(row_id // 15_000)) for row_id in range(30_000)
    )


def test_invalid_destination_prevents_all_writes(spark, table_of):
    routed_df = create_df(
        spark, [(1, "x", "a"), (2, "y", "b")], f"{SCHEMA}, route string"
    )
    valid_table = table_of([])
    for invalid_table in ("no_such_table", table_of([], "id bigint"), valid_table):
        with pytest.raises(DestinationError):
            routed_append(
                routed_df,
                {
                    "a": Destination(valid_table, ["id", "label"]),
                    "b": Destination(invalid_table, ["id", "label"]),
                },
            )
    assert table_scan(spark, valid_table).isEmpty()


def test_replayed_load_appends_only_missing_rows(spark, table_of):
    existing_rows = [(1, "before", "w", 5)] * 3 + [
        (2, "before", "w", 5),
        (3, "earlier", "w", 4),
        (3, "other", "v", 5),
    ]
    table = table_of(existing_rows, f"{SCHEMA}, writer_id string, batch_id bigint")
    batch_df = create_df(
        spark, [(1, "after")] * 25_000 + [(2, "after"), (3, "after")], SCHEMA
    )
    for _ in range(2):
        ExactlyOnceDestination(table, ["id", "label"], key="id").write(
            batch_df, Load("w", 5)
        )
    assert to_multiset(table_scan(spark, table)) == to_multiset(
        existing_rows + [(1, "after", "w", 5)] * 24_997 + [(3, "after", "w", 5)]
    )


def test_distinct_destination_does_not_update_existing_rows(spark, table_of):
    table = table_of([(1, "first")])
    df = create_df(spark, [(1, "again"), (2, "same"), (2, "same"), (3, "same")], SCHEMA)
    DistinctDestination(table, ["id", "label"], key="id").write(df, Load())
    assert to_multiset(table_scan(spark, table)) == to_multiset(
        [(1, "first"), (2, "same"), (3, "same")]
    )


def test_initial_load_into_empty_table_skips_key_lookup(spark, sandbox):
    table = sandbox.empty_table(DATED_SCHEMA, "day")
    df = materialize(
        create_df(
            spark, [(n % 50, "x", START.date()) for n in range(70)], DATED_SCHEMA
        ).coalesce(1),
        "load",
    )
    with records_read_by_tasks(spark) as records_read:
        DistinctDestination(table, df.columns, key="id", day="day").write(df, Load())
    assert sum(records_read) <= 2 * 70
    assert to_multiset(table_scan(spark, table).select("id")) == to_multiset(range(50))


def test_destination_does_not_recount_large_branch(spark, sandbox):
    table = sandbox.table_of(
        create_df(spark, [(n, "old", START.date()) for n in range(100)], DATED_SCHEMA),
        "day",
    )
    rows = [(n, "new", START.date(), "a") for n in range(MAX_LOCATED_ROWS + 1)]
    routed_df = materialize(
        create_df(spark, rows, f"{DATED_SCHEMA}, route string").coalesce(1), "load"
    )
    destination = DistinctDestination(
        table, ["id", "label", "day"], key="id", day="day"
    )
    # A cache scan reports one record per columnar batch, so fit all rows into a single batch.
    single_batch_conf = {"spark.sql.inMemoryColumnarStorage.batchSize": str(len(rows))}
    with session_settings(spark, single_batch_conf), records_read_by_tasks(
        spark
    ) as records_read:
        write_branches(routed_df, {"a": destination}, Load("w", 1, may_be_retry=False))
    # One scan each to count the branch, list its days, broadcast its keys and write it.
    assert records_read.count(1) == 4
    assert to_multiset(table_scan(spark, table).select("label")) == {
        "old": 100,
        "new": len(rows) - 100,
    }


@pytest.mark.parametrize("column", ["id", "label"])
def test_size_estimate_is_unchanged_by_precomputed_row_count(spark, column):
    df = create_df(spark, [(1, "x" * 1000), (1, ""), (None, None)], SCHEMA).select(
        column
    )
    assert estimate_size_bytes(df, n_rows=3) == estimate_size_bytes(df)
    assert estimate_size_bytes(df.limit(0), n_rows=0) == 0


@pytest.mark.parametrize("day", ["day", None])
def test_edge_case_rows_deduplicate_consistently_in_empty_and_populated_tables(
    spark, sandbox, either_size, day
):
    table = sandbox.empty_table(DATED_SCHEMA, day)
    destinations = {
        "a": DistinctDestination(table, ["id", "label", "day"], key="id", day=day)
    }

    def write_and_read_back(rows, load):
        write_branches(
            create_df(spark, rows, DATED_SCHEMA).withColumn("route", F.lit("a")),
            destinations,
            load,
        )
        return to_multiset(table_scan(spark, table).select("id", "label"))

    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)
    edge_case_rows = [
        (1, None, monday),
        (2, "", None),
        (3, "x", monday),
        (3, "x", tuesday),
        (None, "no key", monday),
    ] * 2
    expected = to_multiset([(1, None), (2, ""), (3, "x"), (None, "no key")])
    assert write_and_read_back([], Load("w", 0)) == to_multiset([])
    assert write_and_read_back(edge_case_rows, Load("w", 0)) == expected
    # A null key never matches an existing key, so every load appends one null-key row.
    assert write_and_read_back(edge_case_rows, Load("v", 0)) == expected + to_multiset(
        [(None, "no key")]
    )
    assert write_and_read_back(
        edge_case_rows, Load("v", 1, may_be_retry=False)
    ) == expected + to_multiset([(None, "no key")] * 2)


def test_failed_rewrite_preserves_existing_rows(spark, sandbox):
    table = sandbox.table_of(spark.range(100))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        replace_rows(
            spark.table(table).selectExpr(
                "if(id < 99, -id, raise_error('stopped')) AS id"
            ),
            table,
        )
    assert to_multiset(table_scan(spark, table)) == to_multiset(range(100))
    replace_rows(spark.table(table).filter("id < 2"), table)
    assert to_multiset(table_scan(spark, table)) == to_multiset([0, 1])


def test_replace_rows_rejects_partitioned_table(spark, sandbox):
    with pytest.raises(DestinationError, match="without partitions"):
        replace_rows(
            create_df(spark, [], SCHEMA),
            sandbox.empty_table(SCHEMA, partitioned_by="label"),
        )


def test_relabel_retry_skips_already_relabelled_tables(spark, sandbox):
    scale_df = create_df(
        spark, [(1, "bad"), (2, "poor")], "mark bigint, satisfaction string"
    )
    edits_df = create_df(
        spark,
        [(1, START, 1, "poor"), (2, START, 2, "fair")],
        TABLE_SCHEMAS["scale_edits"],
    )
    tables = [
        sandbox.table_of(
            create_df(spark, [("bad",), ("poor",), (None,)], "mark string")
        )
        for _ in range(2)
    ]
    upkeep.relabel_tables(tables[:1], scale_df, edits_df, revision="spring")
    upkeep.relabel_tables(tables, scale_df, edits_df, revision="spring")
    assert [to_multiset(table_scan(spark, table)) for table in tables] == [
        to_multiset(["poor", "fair", None])
    ] * 2


@pytest.mark.parametrize("finished_steps", [1, 2, 3])
def test_interrupted_move_loses_no_rows_and_completes_on_retry(
    spark, sandbox, scale, monkeypatch, finished_steps
):
    existing_rows = [("Neutral",), ("Happy",), ("Happy",), ("No grade",), (None,)]
    low, high = (
        sandbox.table_of(create_df(spark, existing_rows, "mark string"))
        for _ in range(2)
    )
    steps = iter([replace_rows] * finished_steps)
    with monkeypatch.context() as patch, contextlib.suppress(StopIteration):
        patch.setattr(
            upkeep, "replace_rows", lambda *args, **kwargs: next(steps)(*args, **kwargs)
        )
        upkeep.move_misrouted(low, high, spark.read.parquet(scale), revision="spring")
    assert to_multiset(table_scan(spark, low)) + to_multiset(
        table_scan(spark, high)
    ) >= to_multiset(label for (label,) in existing_rows * 2)

    upkeep.move_misrouted(low, high, spark.read.parquet(scale), revision="spring")
    assert to_multiset(table_scan(spark, low)) == to_multiset(
        ["Neutral"] * 2 + ["No grade", None]
    )
    assert to_multiset(table_scan(spark, high)) == to_multiset(
        ["Happy"] * 4 + ["No grade", None]
    )


def test_move_and_relabel_can_share_revision_name(spark, sandbox):
    scale_df = create_df(
        spark,
        [(1, "bad"), (2, "poor"), (5, "good")],
        "mark bigint, satisfaction string",
    )
    edits_df = create_df(
        spark,
        [(1, START, 1, "poor"), (2, START, 2, "fair")],
        TABLE_SCHEMAS["scale_edits"],
    )
    low, high = (
        sandbox.table_of(create_df(spark, [("bad",), ("good",)], "mark string"))
        for _ in range(2)
    )
    for _ in range(2):
        upkeep.relabel_tables([low, high], scale_df, edits_df, revision="spring")
        upkeep.move_misrouted(low, high, scale_df, revision="spring")
    assert [to_multiset(table_scan(spark, table)) for table in (low, high)] == [
        to_multiset(["poor"] * 2),
        to_multiset(["good"] * 2),
    ]
    assert [len(list_superseded_folders(spark, table)) for table in (low, high)] == [
        2,
        2,
    ]
