"""Test that skew-handling operators match reference results and distribute hot keys across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from markroute.operators.as_of import as_of_join
from markroute.operators.chains import resolve_chains
from markroute.operators.joins import _salts_per_key, join_many_to_one, select_new_rows
from markroute.operators.lookup import lookup_enrich, lookup_view
from markroute.operators.slices import (
    SLICE_COL,
    with_preceding_counts,
    plan_slices,
    with_next_value,
)
from markroute.queries.dataset import run_stream_to_completion
from markroute.session import session_settings
from markroute.sources.feeds import read_file_stream
from tests.support import to_multiset, create_df


def skewed_key(rng):
    return 7 if rng.random() < 0.5 else rng.randrange(40)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    rng = random.Random(0)
    rows = [
        (rng.choice([skewed_key(rng), None]), rng.choice(["a", "a", None]), n % 50)
        for n in range(2000)
    ]
    df = create_df(spark, rows, "key int, kind string, n int")
    lookup_rows = [(key, "a", str(key)) for key in [*range(30), 2**32 + 7]]
    lookup_df = create_df(spark, lookup_rows, "key bigint, kind string, value string")
    expected_df = df.join(lookup_df, ["key", "kind"], how)
    assert to_multiset(
        join_many_to_one(df, lookup_df, ["key", "kind"], how).select(
            expected_df.columns
        )
    ) == to_multiset(expected_df)


@pytest.mark.parametrize(
    "key, value",
    [("7", "id"), ("7", "0"), ("NULL", "id")],
    ids=["one key", "copies", "nulls"],
)
def test_join_distributes_hot_key_across_tasks(spark, as_if_large, key, value):
    df = spark.range(0, 30_000, 1, 16).selectExpr(
        f"if(id % 2 = 0, {key}, id)", f"if(id % 2 = 0, {value}, id)"
    )
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        joined_df = join_many_to_one(
            df.toDF("key", "n"), spark.range(30_000).toDF("key"), ["key"]
        )
        rows_per_task = to_multiset(joined_df.select(F.spark_partition_id()))
    assert rows_per_task.total() == 30_000
    assert max(rows_per_task.values()) < 6_000


@pytest.mark.parametrize(
    "key, found_by",
    [("7", "past traffic"), ("7", "adaptive execution"), ("NULL", "nothing")],
)
def test_large_lookup_distributes_stream_hot_key_across_tasks(
    spark, as_if_large, tmp_path, key, found_by
):
    df = spark.range(0, 30_000, 1, 16).selectExpr(
        f"if(id % 2 = 0, {key}, id) AS key", "id AS n"
    )
    df.write.parquet(f"{tmp_path}/feed")
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.files.minPartitionNum": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": str(found_by == "adaptive execution"),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with session_settings(spark, settings):
        lookup = lookup_view(spark.range(30_000).selectExpr("id", "-id AS value"), "id")
        stream_df = read_file_stream(spark, f"{tmp_path}/feed", "key bigint, n bigint")
        enriched_df = lookup_enrich(
            stream_df, lookup, "key", traffic=df if found_by == "past traffic" else None
        )
        result_df = run_stream_to_completion(
            enriched_df.withColumn("task", F.spark_partition_id())
        )
    rows_per_task = to_multiset(result_df.filter("value <=> -key").select("task"))
    assert rows_per_task.total() == 30_000
    assert max(rows_per_task.values()) < 6_000


@pytest.mark.parametrize("partitions", [2_000, 20_000])
def test_hot_key_replication_scales_linearly_with_partitions(
    spark, as_if_large, partitions
):
    df = spark.range(50_000).selectExpr("id % 500 AS key")
    lookup_df = spark.range(500).toDF("key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        n_replicas = lookup_df.agg(F.sum(_salts_per_key(df, ["key"], df))).first()[0]
    assert 8 * partitions <= n_replicas <= 16 * partitions


def test_select_new_rows_deduplicates_and_excludes_existing_keys(spark, either_size):
    incoming_df = create_df(
        spark, [(1, "a")] * 50 + [(2, None)] * 2 + [(3, "c")], "id bigint, label string"
    )
    existing_df = create_df(spark, [(3,), (3,), (4,)], "id bigint")
    assert to_multiset(select_new_rows(incoming_df, existing_df, "id")) == to_multiset(
        [(1, "a"), (2, None)]
    )


def test_slices_are_contiguous_and_balanced_for_bursty_data(spark, as_if_large):
    df = spark.range(12_000).selectExpr(
        "if(id % 4 = 0, id, NULL) AS key", "if(id < 11000, id, id * id) AS at"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        slice_plan = plan_slices(df, ["key"], ["at"])
    sliced_rows = slice_plan.assign(df).orderBy("at").collect()
    hot_key_slice_ids = [row[SLICE_COL] for row in sliced_rows if row.key is None]
    assert len(sliced_rows) == 12_000
    assert (
        hot_key_slice_ids == sorted(hot_key_slice_ids) and hot_key_slice_ids[-1] > 256
    )
    assert max(Counter(hot_key_slice_ids).values()) < 100
    assert {row[SLICE_COL] for row in sliced_rows if row.key is not None} == {0}


def test_preceding_counts_and_next_values_span_slice_boundaries(spark, either_size):
    rng = random.Random(1)
    rows = [(skewed_key(rng), at, rng.random() < 0.3) for at in range(1500)]
    df = create_df(spark, rng.sample(rows, len(rows)), "key int, at int, flag boolean")

    expected_counts = [
        (*row, sum(flag for key, at, flag in rows if key == row[0] and at < row[1]))
        for row in rows
    ]
    assert to_multiset(
        with_preceding_counts(df, ["key"], ["at"], flags=F.col("flag"))
    ) == to_multiset(expected_counts)
    expected_next = [
        (*row, next((at for key, at, _ in rows if key == row[0] and at > row[1]), None))
        for row in rows
    ]
    assert to_multiset(with_next_value(df, ["key"], "at", "next")) == to_multiset(
        expected_next
    )


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_as_of_join_returns_effective_version(spark, either_size, may_broadcast):
    rng = random.Random(2)
    edit_times = [*range(5, 25), None]
    versions = [
        (skewed_key(rng), rng.choice(edit_times), n, rng.choice(["a", "b", None]))
        for n in range(150)
    ]
    versions += [*versions[:20], (None, 0, 999, "no key")]
    events = [
        (
            n,
            rng.choice([skewed_key(rng)] * 5 + [None]),
            rng.choice([*range(60), 9, 9, None]),
        )
        for n in range(1500)
    ]
    events += events[:30]

    def get_effective_version(key, event_time):
        if key is None or event_time is None:
            return None, None
        candidates = [
            (-1 if edited_at is None else edited_at, n, value)
            for k, edited_at, n, value in versions
            if k == key
        ]
        return max(
            (version for version in candidates if version[0] <= event_time),
            default=(None,) * 3,
            key=lambda v: v[:2],
        )[1:]

    events_df = create_df(spark, events, "id int, key int, at int")
    history_df = create_df(
        spark, versions, "key bigint, edited_at int, edit_id int, value string"
    )
    joined_df = as_of_join(
        events_df, history_df, "key", "at", may_broadcast=may_broadcast
    )
    assert to_multiset(joined_df) == to_multiset(
        (*row, *get_effective_version(*row[1:])) for row in events
    )


def test_as_of_join_forward_fills_empty_slices_caused_by_duplicates(spark, as_if_large):
    duplicates_df = spark.range(3000).selectExpr(
        "7 AS key", "if(id < 2900, 10, id) AS at"
    )
    history_df = create_df(
        spark, [(7, 1, 1), (7, 2950, 2)], "key int, edited_at bigint, edit_id int"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = as_of_join(
            duplicates_df.distinct(), history_df, "key", "at", traffic=duplicates_df
        )
    assert to_multiset(joined_df.select("edit_id")) == to_multiset([1] * 51 + [2] * 50)


def test_resolve_chains_handles_deep_chains_and_detects_cycles(spark, either_size):
    rng = random.Random(3)
    chain = {n: n + 1 for n in range(150)}
    cycle = {1000 + n: 1000 + (n + 1) % 64 for n in range(64)}
    random_edges = {
        n: rng.choice([0, 0, 1000, n, None, rng.randrange(2000, 2400)])
        for n in range(2000, 2400)
    }
    edges = {**chain, **cycle, **random_edges}

    def find_root_and_depth(key):
        visited = set()
        while edges.get(key) is not None and key not in visited:
            visited.add(key)
            key = edges[key]
        return (None, None) if key in visited else (key, len(visited))

    resolved_df = resolve_chains(
        create_df(spark, edges.items(), "id bigint, next bigint"), "id", "next"
    )
    assert to_multiset(resolved_df) == to_multiset(
        (key, *find_root_and_depth(key))
        for key, target in edges.items()
        if target is not None
    )
