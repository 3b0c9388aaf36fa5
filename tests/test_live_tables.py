"""Test that live tables match their reference SQL over all input so far, regardless of batching, order or failures."""

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from markroute.queries import live_tables
from markroute.queries.dataset import read_table
from markroute.sinks.merge import MergeTable
from markroute.storage import materialize
from markroute.streaming.alerts import LowShareAlerts
from markroute.streaming.counts import HourlyRouteCounts
from markroute.streaming.labels import LabelsInForce
from markroute.streaming.latest import LatestMarks
from markroute.streaming.recoveries import LowRecoveries, with_next_high_grade
from markroute.streaming.sessions import GradingSessions
from markroute.streaming.streaks import LowStreaks
from tests.odd_data import make_edge_case_tables
from tests.support import (
    START,
    FileStreamInput,
    assert_matches_sql,
    to_multiset,
    create_df,
    make_message,
    records_read_by_tasks,
    write_tables,
)

MINUTES_PER_DAY = 24 * 60

# Maps each live table class to its reference SQL and the name of its result table.
LIVE_TABLES = {
    HourlyRouteCounts: (live_tables.HOURLY_ROUTE_COUNTS_SQL, "counts"),
    LatestMarks: (live_tables.LATEST_MARKS_SQL, "marks"),
    LabelsInForce: (live_tables.LABELS_AS_OF_PUBLISH_SQL, "labels"),
    LowShareAlerts: (live_tables.LOW_SHARE_ALERTS_SQL, "alerts"),
    GradingSessions: (live_tables.GRADING_SESSIONS_SQL, "sessions"),
    LowStreaks: (live_tables.LOW_STREAKS_SQL, "streaks"),
    LowRecoveries: (live_tables.LOW_RECOVERIES_SQL, "recoveries"),
}


def make_out_of_order_batches(messages, n_batches):
    """Split messages into batches by publish time, assigning about 20% of them to a random batch."""
    rng = random.Random(0)
    batches = [[] for _ in range(n_batches)]
    for index, message in enumerate(sorted(messages, key=lambda row: row[1])):
        batches[
            (
                rng.randrange(n_batches)
                if rng.random() < 0.2
                else index * n_batches // len(messages)
            )
        ].append(message)
    return batches


def fail_once(monkeypatch, table_name, *, after_writing):
    original_add = MergeTable._add

    def add_or_fail(self, changes, load):
        if not self.path.endswith(table_name) or after_writing:
            original_add(self, changes, load)
        if self.path.endswith(table_name):
            monkeypatch.undo()
            raise OSError("made to fail")

    monkeypatch.setattr(MergeTable, "_add", add_or_fail)


@pytest.mark.parametrize("kind", LIVE_TABLES)
def test_live_table_matches_sql_after_each_batch_and_retry(
    spark, odd_dir, inbox, tmp_path, monkeypatch, kind
):
    sql, result_table = LIVE_TABLES[kind]
    tables = make_edge_case_tables()
    edits_input = FileStreamInput(spark, tmp_path / "edits", "scale_edits")
    scale_df = read_table(spark, odd_dir, "mark_scale")
    extra_inputs = {
        HourlyRouteCounts: [scale_df],
        LatestMarks: [scale_df],
        LabelsInForce: [scale_df, edits_input.stream()],
    }

    def run_stream():
        kind(spark, f"{tmp_path}/live").start(
            inbox.stream(), *extra_inputs.get(kind, [])
        ).awaitTermination()

    cumulative_input = {
        "grade_messages": [],
        "scale_edits": [],
        "mark_scale": tables["mark_scale"],
    }
    for batch_index, batch in enumerate(
        make_out_of_order_batches(tables["grade_messages"], 3)
    ):
        edits = tables["scale_edits"][2 - batch_index :: 3]
        inbox.deliver(batch)
        edits_input.deliver(edits)
        cumulative_input["grade_messages"] += batch
        cumulative_input["scale_edits"] += edits
        if batch_index < 2:
            fail_once(monkeypatch, result_table, after_writing=batch_index == 1)
            with pytest.raises(StreamingQueryException, match="made to fail"):
                run_stream()
        run_stream()
        assert_matches_sql(
            kind(spark, f"{tmp_path}/live").read(),
            sql,
            write_tables(tmp_path, cumulative_input),
        )
    assert not kind(spark, f"{tmp_path}/live").read().isEmpty()


@pytest.mark.parametrize(
    "kind", [LowShareAlerts, GradingSessions, LowStreaks, LowRecoveries]
)
def test_live_table_matches_sql_with_large_input_plan(
    spark, odd_dir, inbox, tmp_path, as_if_large, kind
):
    messages = make_edge_case_tables()["grade_messages"]
    inbox.deliver(messages[::2])
    inbox.deliver(messages[1::2])
    live_table = kind(spark, f"{tmp_path}/live")
    live_table.start(inbox.stream()).awaitTermination()
    assert_matches_sql(live_table.read(), LIVE_TABLES[kind][0], odd_dir)


def process_and_read(live_table, inbox, messages):
    inbox.deliver(messages)
    live_table.start(inbox.stream()).awaitTermination()
    return live_table.read()


def test_late_grade_merges_multi_day_session_with_next_session(spark, inbox, tmp_path):
    sessions = GradingSessions(spark, f"{tmp_path}/live")
    three_day_messages = [
        make_message(minute, "1", minute)
        for minute in range(0, 3 * MINUTES_PER_DAY + 1, 30)
    ]
    separate_df = process_and_read(
        sessions,
        inbox,
        [*three_day_messages, make_message(-1, "5", 3 * MINUTES_PER_DAY + 60)],
    )
    assert to_multiset(separate_df.select("n_messages", "final_mark")) == to_multiset(
        [(145, 1), (1, 5)]
    )
    merged_df = process_and_read(
        sessions,
        inbox,
        [make_message(-2, "3", 3 * MINUTES_PER_DAY + 30), three_day_messages[0]],
    )
    assert to_multiset(merged_df) == to_multiset(
        [(1, 1, START, START + timedelta(days=3, hours=1), 147, 5)]
    )


def test_late_high_grade_splits_multi_week_streak(spark, inbox, tmp_path):
    streaks = LowStreaks(spark, f"{tmp_path}/live")
    weekly_messages = [
        make_message(week, "1", 7 * MINUTES_PER_DAY * week + 60) for week in range(6)
    ]
    assert to_multiset(
        process_and_read(streaks, inbox, weekly_messages)
    ) == to_multiset([(1, 0, 5, 6)])
    assert to_multiset(
        process_and_read(streaks, inbox, weekly_messages[:2])
    ) == to_multiset([(1, 0, 5, 6)])
    assert to_multiset(
        process_and_read(streaks, inbox, [make_message(9, "5", 28 * MINUTES_PER_DAY)])
    ) == to_multiset([(1, 0, 3, 4)])
    assert to_multiset(
        process_and_read(streaks, inbox, [make_message(6, "2", 90 * MINUTES_PER_DAY)])
    ) == to_multiset([(1, 0, 3, 4), (1, 4, 6, 3)])


def test_late_high_grade_updates_recovery_within_seven_day_window(
    spark, inbox, tmp_path
):
    recoveries = LowRecoveries(spark, f"{tmp_path}/live")

    def process_and_collect(*messages):
        return dict(
            process_and_read(recoveries, inbox, messages)
            .select("message_id", "recovery_id")
            .collect()
        )

    low_grades = [
        make_message(1, "1", -1),
        make_message(2, "2", 0),
        make_message(4, "1", 7 * MINUTES_PER_DAY),
    ]
    assert process_and_collect(
        *low_grades, make_message(3, "5", 7 * MINUTES_PER_DAY)
    ) == {1: None, 2: 3, 4: None}
    high_grades = [
        make_message(9, "4", MINUTES_PER_DAY),
        make_message(8, "4", MINUTES_PER_DAY),
    ]
    assert process_and_collect(
        *high_grades, make_message(7, "3", 2 * MINUTES_PER_DAY)
    ) == {1: 8, 2: 8, 4: None, 7: 3}


def test_next_high_grade_returns_full_row_without_shuffling_redundant_columns(
    spark, either_size
):
    low_row = (1, 7, START, True, "app")
    high_row = (-(2**63), 7, START + timedelta(hours=1), False, None)
    schema = "message_id bigint, respondent_id bigint, publish_time timestamp_ntz, is_low boolean, channel string"
    matched_df = with_next_high_grade(
        materialize(create_df(spark, [low_row, high_row], schema), "grades"),
        timedelta(days=7),
    )
    # Only the final operator (the first line of the plan) may build the full row struct.
    _, child_plan = (
        matched_df._jdf.queryExecution().optimizedPlan().toString().split("\n", 1)
    )
    assert not re.search(r"struct\([^)]*(respondent_id|is_low)", child_plan)
    assert to_multiset(matched_df) == to_multiset([(*low_row, high_row)])


def test_recoveries_do_not_reread_newly_written_backlog(spark, inbox, tmp_path):
    recoveries = LowRecoveries(spark, f"{tmp_path}/live")
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    inbox.deliver([make_message(n, str(n % 5 + 1), n, n % 101) for n in range(5000)])
    with records_read_by_tasks(spark) as records_read:
        recoveries.start(inbox.stream()).awaitTermination()
    assert 5000 <= sum(records_read) < 5500
    assert set(get_cached_rdds()) <= cached_before
    assert (recoveries.tables["seen"].read().count(), recoveries.read().count()) == (
        5000,
        3000,
    )


def test_recoveries_skip_size_estimation_of_backlog_high_grades(spark, inbox, tmp_path):
    inbox.deliver([make_message(n, "15"[n % 2], n) for n in range(400)])
    with records_read_by_tasks(spark) as records_read:
        LowRecoveries(spark, f"{tmp_path}/live").start(
            inbox.stream()
        ).awaitTermination()
    # Six scans: the source, the "seen" write, and two each for low and high grades (hot key detection and matching).
    assert len([n for n in records_read if n]) == 6


def test_recoveries_handle_nulls_duplicate_ids_and_empty_batches(
    spark, inbox, tmp_path, either_size
):
    recoveries = LowRecoveries(spark, f"{tmp_path}/live")

    def process_and_collect(*messages):
        return to_multiset(
            process_and_read(recoveries, inbox, messages).select(
                "message_id", "recovery_id"
            )
        )

    null_time_messages = [
        (5, None, "1", None, 1, None, None),
        (6, None, "5", None, 1, None, None),
    ]
    ignored_messages = [
        make_message(7, None),
        make_message(8, ""),
        make_message(9, "1", 0, None),
        make_message(10, "5", 1, None),
    ]
    edge_cases = [
        make_message(1, "1"),
        make_message(2, "5"),
        make_message(3, "4", 60),
        make_message(4, "2", 60),
        *null_time_messages,
        *ignored_messages,
    ] * 2
    for batch in (edge_cases, []):
        assert process_and_collect(*batch) == to_multiset(
            [(1, 3), (4, None), (5, None)]
        )
    assert process_and_collect(
        *edge_cases, make_message(11, "5", MINUTES_PER_DAY)
    ) == to_multiset([(1, 3), (4, 11), (5, None)])


@pytest.mark.parametrize(
    "kind", [LowShareAlerts, GradingSessions, LowStreaks, LowRecoveries]
)
def test_small_batch_reads_fraction_of_affected_partitions(
    spark, inbox, tmp_path, kind
):
    def make_grade(message_id, minute):
        timestamp = START + timedelta(minutes=minute)
        return (
            message_id,
            timestamp,
            str(message_id % 5 + 1),
            timestamp,
            message_id % 20_011,
            message_id % 10_007,
            None,
        )

    live_table = kind(spark, f"{tmp_path}/live")
    process_and_read(
        live_table, inbox, [make_grade(n, n / 20) for n in range(40 * MINUTES_PER_DAY)]
    )
    inbox.deliver([make_grade(10**6 + n, 300 * n) for n in range(10)])
    with records_read_by_tasks(spark) as records_read:
        live_table.start(inbox.stream()).awaitTermination()
    assert 10 < sum(records_read) < 8_000


def test_late_high_grade_retracts_alerts(spark, inbox, tmp_path):
    alerts = LowShareAlerts(spark, f"{tmp_path}/live")
    initial_alerts_df = process_and_read(
        alerts,
        inbox,
        [
            make_message(n, mark, MINUTES_PER_DAY - 1)
            for n, mark in enumerate("1111115555")
        ],
    )
    assert to_multiset(initial_alerts_df) == to_multiset(
        (1, START + timedelta(hours=hour), 10, 6) for hour in (0, 6, 12, 18)
    )
    assert to_multiset(
        process_and_read(alerts, inbox, [make_message(10, "4", MINUTES_PER_DAY)])
    ) == to_multiset([(1, START, 10, 6)])


@pytest.mark.parametrize("kind", [LowShareAlerts, GradingSessions])
def test_out_of_range_timestamps_share_partitions_without_affecting_results(
    spark, inbox, tmp_path, kind
):
    rng = random.Random(4)
    base_times = [datetime(2000, 1, 1), datetime(2100, 1, 1)] * 20 + [
        datetime(1970, 1, day) for day in range(1, 30, 3)
    ]
    event_times = [
        rng.choice(base_times)
        + timedelta(minutes=rng.randint(-2 * MINUTES_PER_DAY, 2 * MINUTES_PER_DAY))
        for _ in range(1000)
    ]
    messages = [
        (n, START, rng.choice("12345"), event_time, 1, 1, None)
        for n, event_time in enumerate(event_times)
    ]
    live_table = kind(spark, f"{tmp_path}/live")
    process_and_read(live_table, inbox, messages[:-5])
    result_df = process_and_read(live_table, inbox, messages[-8:])
    assert_matches_sql(
        result_df,
        LIVE_TABLES[kind][0],
        write_tables(tmp_path, {"grade_messages": messages}),
    )
    assert (
        len({partition_dir.name for partition_dir in tmp_path.glob("live/*/*/day=*")})
        <= 5
    )
