"""Test upserts into Parquet tables."""

import itertools
import random
import shutil
from datetime import timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from markroute.plans.upkeep import SegmentLookup
from markroute.session import session_settings
from markroute.sinks import merge
from markroute.sinks.days import key_to_cell
from markroute.sinks.merge import MergeTable
from markroute.sources.schemas import TABLE_SCHEMAS
from tests.support import START, to_multiset, create_df, records_read_by_tasks

SCHEMA = "id bigint, label string"


@pytest.fixture
def table(spark, tmp_path):
    return MergeTable(spark, str(tmp_path), SCHEMA, key=["id"])


def test_table_matches_expected_state_across_loads_and_compaction(
    spark, table, tmp_path, either_size
):
    rng = random.Random(0)
    expected_states = [{}]
    for _ in range(11):
        expected_states.append(
            {key: rng.choice(["a", "b", None]) for key in rng.sample(range(12), 8)}
        )
        table.replace(
            table.read(), create_df(spark, expected_states[-1].items(), SCHEMA)
        )
        assert to_multiset(table.read()) == to_multiset(expected_states[-1].items())

    assert len(table.superseded()) == 8
    for path in table.superseded():
        shutil.rmtree(path)
    assert len(list(tmp_path.glob("loads=*"))) == 4
    table.compact()
    assert to_multiset(table.read()) == to_multiset(expected_states[-1].items())
    assert to_multiset(table.read(before=10)) == to_multiset(
        expected_states[-2].items()
    )


def test_uncommitted_load_is_not_visible_and_can_be_retried(spark, table, tmp_path):
    table.merge(create_df(spark, [(1, "old")], SCHEMA))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.merge(
            spark.range(100).selectExpr(
                "id", "if(id < 99, 'new', raise_error('stopped')) AS label"
            )
        )
    MergeTable(spark, table.path, SCHEMA, key=["id"]).merge(
        create_df(spark, [(1, "written but not listed")], SCHEMA)
    )
    max(tmp_path.glob("_manifests/*.json")).unlink()
    assert to_multiset(table.read()) == to_multiset([(1, "old")])

    table.merge(create_df(spark, [(1, "new")], SCHEMA))
    assert to_multiset(table.read()) == to_multiset([(1, "new")])


def test_merge_is_idempotent_and_rejects_earlier_load_id(spark, tmp_path):
    log_table = MergeTable(spark, str(tmp_path), SCHEMA)
    for load_id in (0, 1, 1):
        log_table.merge(create_df(spark, [(load_id, "x")], SCHEMA), load_id)
    assert to_multiset(log_table.read().select("id")) == to_multiset([0, 1])
    with pytest.raises(ValueError, match="cannot go back"):
        log_table.merge(create_df(spark, [], SCHEMA), 0)


def test_read_prunes_day_partitions(spark, tmp_path):
    daily_table = MergeTable(spark, str(tmp_path), "id bigint, day date", day="day")
    days = "DATE '-0001-01-01', DATE '2025-03-03', DATE '2025-03-04', DATE '+10000-01-01', NULL"
    df = spark.sql(f"SELECT posexplode(array({days})) AS (id, day)")
    daily_table.merge(df)

    pruned_df = daily_table.read(within=daily_table.reach(df.filter("id IN (0, 3, 4)")))
    assert (
        to_multiset(pruned_df.select("id")) == to_multiset([0, 3, 4])
        and len(pruned_df.inputFiles()) == 3
    )
    assert to_multiset(
        daily_table.read(
            within=daily_table.reach(df.filter("id = 2"), onwards=True)
        ).select("id")
    ) == to_multiset([2, 3, 4])
    assert daily_table.read().exceptAll(df).isEmpty()


@pytest.mark.parametrize(
    "n_wanted, most_read", [(10, 3_000), (1_000, 200_000), (30_000, 200_000)]
)
def test_data_skipping_by_cell_returns_all_requested_rows(
    spark, tmp_path, n_wanted, most_read
):
    daily_table = MergeTable(
        spark, str(tmp_path), "id bigint, day date", day="day", cell=key_to_cell("id")
    )
    df = spark.range(200_000).selectExpr(
        "id", "if(id % 2 = 0, DATE '2025-03-03', NULL) AS day"
    )
    daily_table.merge(df)
    pruned_df = daily_table.read(within=daily_table.reach(df.filter(df.id < n_wanted)))
    with records_read_by_tasks(spark) as records_read:
        assert pruned_df.selectExpr(f"count_if(id < {n_wanted})").first()[0] == n_wanted
    assert n_wanted <= sum(records_read) <= most_read


def test_merge_avoids_directory_listing_with_long_load_history(
    spark, table, tmp_path, monkeypatch
):
    table.merge(create_df(spark, [(1, "old")], SCHEMA))
    for version in range(1, 3000):
        shutil.copy(
            tmp_path / "_manifests" / "000000000.json",
            tmp_path / "_manifests" / f"{version:09d}.json",
        )
    exists_calls, original_exists = [], merge.exists
    monkeypatch.setattr(merge, "list_names", None)
    monkeypatch.setattr(
        merge,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    reopened_table = MergeTable(spark, table.path, SCHEMA, key=["id"])
    reopened_table.merge(create_df(spark, [(2, "new")], SCHEMA))
    assert to_multiset(reopened_table.read()) == to_multiset([(1, "old"), (2, "new")])
    assert (
        len(exists_calls) < 30 and (tmp_path / "_manifests" / "000003000.json").exists()
    )


def test_read_after_small_upsert_does_not_shuffle_unchanged_rows(spark, table):
    table.merge(spark.range(0, 1000, 1, 1).selectExpr("id", "'old' AS label"))
    table.merge(create_df(spark, [(1, "new")], SCHEMA))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert sorted(
            to_multiset(table.read().selectExpr("spark_partition_id()")).values()
        ) == [1, 999]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))), ids=str)
def test_segment_lookup_is_independent_of_load_order(spark, tmp_path, order):
    older_time = START
    newer_time = START + timedelta(days=1)
    older_edits = [
        (9, older_time, 1, False, "undone"),
        (8, older_time, 2, False, "revived"),
        (7, older_time, 3, True, None),
    ]
    newer_edits = [
        (1, newer_time, 1, False, None),
        (2, newer_time, 2, True, "x"),
        (3, newer_time, 3, False, "c"),
        (4, newer_time, 3, False, "tie"),
    ]
    respondents_df = create_df(
        spark, [(1, "a"), (2, "b"), (4, "d")], "respondent_id bigint, segment string"
    )
    segments = SegmentLookup(spark, str(tmp_path))
    loads = [
        lambda: segments.start_from(respondents_df),
        lambda: segments.merge_edits(
            create_df(spark, older_edits, TABLE_SCHEMAS["respondent_edits"])
        ),
        lambda: segments.merge_edits(
            create_df(spark, newer_edits * 2, TABLE_SCHEMAS["respondent_edits"])
        ),
    ]
    for index in (*order, order[0]):
        loads[index]()
    assert to_multiset(segments.read()) == to_multiset(
        [(1, None, 1), (3, "tie", 4), (4, "d", None)]
    )
