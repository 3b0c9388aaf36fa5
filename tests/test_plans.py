"""Test the physical plan properties required to run at scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from markroute.operators.joins import join_many_to_one
from markroute.operators.lookup import lookup_enrich
from markroute.plans.grades import extract_grades, load_scale
from markroute.queries import batches, lookups, reports, steps
from markroute.queries.dataset import read_table
from markroute.session import BROADCAST_BYTES_KEY, ROWS_PER_GROUP_KEY, session_settings
from markroute.storage import materialize, new_scratch_path
from tests.support import records_read_by_tasks


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        with session_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            df.explain()
    return stdout.getvalue()


@pytest.fixture
def without_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_routing_parses_once_and_reads_only_payload_in_single_jvm_pass(
    spark, data_dir, scale
):
    labelled_df = lookup_enrich(
        extract_grades(read_table(spark, data_dir, "grade_messages")),
        load_scale(spark, scale),
        "mark",
    )
    plan = get_query_plan(labelled_df.select("route", "satisfaction"))
    assert not re.search("Exchange|Join|Python|from_json", plan)
    assert plan.count("RLIKE") == 1
    assert "ReadSchema: struct<payload:string>" in plan


def test_logging_adds_single_arrow_udf_without_payload_input(spark, data_dir):
    plan = get_query_plan(batches.batch_route_messages(spark, data_dir))
    (python_node,) = re.findall(r"\w*Python .*", plan)
    assert python_node.startswith("ArrowEvalPython") and not re.search(
        "payload|message_id", python_node
    )
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<message_id:bigint,payload:string>" in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        lookups.lookup_enrich_chained,
        steps.registered_senders,
        steps.cards_routed_by_rules,
    ],
)
def test_small_lookups_avoid_shuffle(spark, data_dir, query):
    assert "Exchange hashpartitioning" not in get_query_plan(query(spark, data_dir))


def test_broadcast_decision_uses_in_memory_size_of_compressed_lookup(spark):
    lookup_df = materialize(
        spark.range(2000).withColumn("label", F.lit("x" * 1000)), "entries"
    )
    with session_settings(spark, {BROADCAST_BYTES_KEY: str(2**20)}):
        joined_df = join_many_to_one(spark.range(10), lookup_df, ["id"])
        assert len(joined_df.collect()) == 10
    assert "Broadcast" not in get_query_plan(joined_df)


def test_large_lookup_uses_bucketed_scan(spark, data_dir, without_broadcasts):
    plan = get_query_plan(steps.registered_senders(spark, data_dir))
    assert "Bucketed: true" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    "query, n_scans",
    [
        (reports.lookup_miss_report, 1),
        (lookups.lookup_enrich_chained, 2),
        (lookups.lookup_override_fallback, 2),
        (steps.registered_senders, 2),
    ],
)
def test_large_lookups_scan_source_at_most_twice_and_parse_once(
    spark, data_dir, query, n_scans
):
    n_messages = read_table(spark, data_dir, "grade_messages").count()
    with session_settings(
        spark, {BROADCAST_BYTES_KEY: "-1", ROWS_PER_GROUP_KEY: "500"}
    ), records_read_by_tasks(spark) as records_read:
        result_df = query(spark, data_dir)
        result_df.write.save(format="noop", mode="append")
    assert records_read.count(n_messages) == n_scans
    assert get_query_plan(result_df).count("RLIKE") <= 1


@pytest.mark.parametrize(
    "query", [reports.invalid_payload_report, reports.worst_outlets_by_district]
)
def test_top_n_reports_apply_group_limit_before_shuffle(spark, data_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_query_plan(query(spark, data_dir))
    )


@pytest.mark.parametrize(
    "query", [lookups.lookup_as_of, lookups.lookup_history, reports.scale_edit_impact]
)
def test_temporal_joins_avoid_cartesian_product_and_single_partition(
    spark, odd_dir, either_size, query
):
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition", get_query_plan(query(spark, odd_dir))
    )


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )
