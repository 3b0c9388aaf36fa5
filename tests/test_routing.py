"""Tests for conditional routing and row logging."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from markroute.operators.routing import branch, union_branches, route
from markroute.operators.taps import log_tap
from markroute.plans.decoding import decode_marks
from markroute.plans.grades import HIGH, LOW
from markroute.plans.routing import route_messages
from markroute.session import session_settings
from markroute.sources.schemas import MESSAGE_SCHEMA
from tests.support import to_multiset, create_df, create_messages_df, make_messages


@pytest.fixture
def marks(spark):
    return create_df(spark, zip([1, 2, 2, 3, 9, None]), "mark int")


def test_route_uses_first_matching_condition(marks):
    conditions = [
        ("edge", marks.mark == 1),
        ("small", marks.mark <= 2),
        ("edge", marks.mark.isin(2, 3)),
    ]
    assert to_multiset(route(marks, conditions)) == to_multiset(
        [(1, "edge"), (2, "small"), (2, "small"), (3, "edge")]
    )


def test_branches_and_unmatched_rows_cover_all_input_rows(marks):
    routed_df = route(
        marks, {"odd": marks.mark.isin(1, 3), "small": marks.mark < 3}, unmatched="rest"
    )
    branches = {name: branch(routed_df, name) for name in ("odd", "small", "rest")}
    assert [to_multiset(df) for df in branches.values()] == [
        to_multiset([1, 3]),
        to_multiset([2, 2]),
        to_multiset([9, None]),
    ]
    assert to_multiset(union_branches(branches).select("mark", "route")) == to_multiset(
        routed_df
    )


def test_route_without_conditions_returns_no_rows(marks):
    assert route(marks, {}).count() == 0


def test_literal_marks_are_decoded_and_logged(spark, logged):
    words = ["one"] * 3 + ["three"] * 2 + ["two"] * 2
    assert to_multiset(
        decode_marks(spark, [1, 2, 3, 2, 3, 1, 1]).select("word")
    ) == to_multiset(words)
    assert logged() == [f"This is the output: {word}" for word in words]


def test_log_tap_logs_when_line_column_is_unused(marks, logged):
    assert log_tap(marks, "100% {}", "mark").count() == 6
    assert logged() == ["100% 1", "100% 2", "100% 2", "100% 3", "100% 9", "100% null"]


def test_log_tap_emits_log_records_when_worker_logging_is_enabled(spark, marks):
    with session_settings(spark, {"spark.sql.pyspark.worker.logging.enabled": "true"}):
        log_tap(marks.filter("mark < 3"), "Got {}", "mark").count()
        logs_df = spark.tvf.python_worker_logs().select("logger", "level", "msg")
        assert to_multiset(logs_df) == to_multiset(
            ("markroute.rows", "INFO", f"Got {mark}") for mark in (1, 2, 2)
        )


def test_log_template_requires_exactly_one_placeholder(marks):
    with pytest.raises(ValueError, match="exactly one"):
        log_tap(marks, "{} and {}", "mark")


def test_each_branch_uses_its_own_log_template(spark, scale, logged):
    messages_df = create_messages_df(spark, make_messages("3", "4", "0", "6", "four"))
    routed_df = route_messages(messages_df, scale).select(
        "mark", "route", "satisfaction"
    )
    assert to_multiset(routed_df) == to_multiset(
        [(3, LOW, "Neutral"), (4, HIGH, "Somewhat happy")]
    )
    assert logged() == [
        'The customer was "Neutral" :(',
        'The customer was "Somewhat happy" :)',
    ]


def test_invalid_payloads_are_quarantined_or_raise_in_strict_mode(
    spark, scale, sandbox
):
    messages = make_messages("3", "four", None)
    invalid_table = sandbox.empty_table(MESSAGE_SCHEMA)
    assert (
        route_messages(
            create_messages_df(spark, messages), scale, invalid_table=invalid_table
        ).count()
        == 1
    )
    assert to_multiset(sandbox.read(invalid_table)) == to_multiset(messages[1:])
    with pytest.raises(SparkRuntimeException, match="Cannot parse"):
        route_messages(create_messages_df(spark, messages), scale, strict=True).count()


def test_only_sampled_rows_are_logged(spark, scale, logged):
    messages_df = create_messages_df(spark, make_messages(*"15" * 100) * 2)
    routed_df = route_messages(messages_df, scale, log_rates={LOW: 0.3})
    rows = routed_df.collect()
    sampled_lines = sorted(row.line for row in rows if row.line)
    assert len(rows) == 400 and 0 < len(sampled_lines) < 200
    assert logged() == sampled_lines
    assert routed_df.filter(
        F.col("line").isNotNull() & (F.col("route") == HIGH)
    ).isEmpty()
