"""Tests for the output, validation and checkpoint recovery of the routing and decoding streams."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from markroute.operators.lookup import InvalidLookupError
from markroute.operators.routing import get_rule_routes
from markroute.plans.grades import (
    DISTINCT_SCHEMA,
    EXACTLY_ONCE_SCHEMA,
    HIGH,
    ID_AND_LABEL_COLUMNS,
    INVALID,
    LABEL_ONLY_COLUMNS,
    LOW,
    UNMATCHED,
    load_scale,
)
from markroute.plans.routing import (
    MERGED_SCHEMA,
    REPLAYED_SCHEMA,
    merge_time_range,
    replay_dead_letters,
)
from markroute.sinks.append import CatalogTable, DestinationError
from markroute.sinks.destinations import Destination, ExactlyOnceDestination
from markroute.sources.feeds import text_stream
from markroute.sources.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS
from markroute.streaming.decoding import (
    read_decoded,
    start_label_decoding,
    start_word_decoding,
)
from markroute.streaming.refresh import RefreshingLookup
from markroute.streaming.routing import (
    start_distinct_routing,
    start_routing,
    start_rule_routing,
)
from markroute.streaming.segments import SEGMENTED_SCHEMA, start_segmenting
from markroute.streaming.writers import start_append
from tests.support import (
    SCALE,
    to_multiset,
    create_df,
    make_message,
    create_messages_df,
    make_messages,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def tables(sandbox):
    return sandbox.empty_tables([LOW, HIGH], "mark string")


@pytest.fixture
def fail_next_append(monkeypatch):
    """Return a function that makes the next append to a named table fail, simulating a crash before the write."""
    original_append = CatalogTable.append
    tables_to_fail = set()

    def append_or_fail(table, df):
        if table.name in tables_to_fail:
            tables_to_fail.remove(table.name)
            raise OSError("made to fail")
        original_append(table, df)

    monkeypatch.setattr(CatalogTable, "append", append_or_fail)
    return tables_to_fail.add


def expected_labels(*marks):
    return to_multiset((LOW if mark <= 3 else HIGH, SCALE[mark]) for mark in marks)


def test_word_decoding_logs_words_and_quarantines_invalid_payloads_across_restarts(
    spark, inbox, tmp_path, logged
):
    for payloads in (["1", "2", "x"], ["3", "4", "5"]):
        inbox.deliver(make_messages(*payloads))
        start_word_decoding(
            inbox.stream(), f"{tmp_path}/checkpoint", output=f"{tmp_path}/out"
        ).awaitTermination()
    assert logged() == [
        f"This is the output: {word}"
        for word in ("null", "null", "one", "three", "two")
    ]
    output_df = read_decoded(spark, f"{tmp_path}/out")
    assert to_multiset(
        output_df.filter("route = 'decoded'").select("word")
    ) == to_multiset(["one", "two", "three", None, None])
    assert to_multiset(
        output_df.filter("route = 'invalid'").select("payload", "problem")
    ) == to_multiset([("x", "not_integer")])


def test_strict_label_decoding_logs_without_output_path_and_fails_on_invalid_payload(
    inbox, scale, tmp_path, logged
):
    inbox.deliver(make_messages("1", "6"))
    start_label_decoding(
        inbox.stream(), scale, f"{tmp_path}/checkpoint", strict=True
    ).awaitTermination()
    assert logged() == [
        "This is the output: Beyond the scale",
        "This is the output: Dissatisfied",
    ]
    inbox.deliver(make_messages("x"))
    with pytest.raises(StreamingQueryException, match="not_integer"):
        start_label_decoding(
            inbox.stream(), scale, f"{tmp_path}/checkpoint", strict=True
        ).awaitTermination()


def test_routing_logs_each_grade_once_and_writes_its_label(
    spark, sandbox, inbox, scale, tables, logged
):
    inbox.deliver(make_messages("1", "2", "3", "0", "x"))
    inbox.deliver(make_messages("4", "5", "6"))
    start_routing(inbox.stream(), scale, tables, sandbox.checkpoint).awaitTermination()
    assert spark.table(tables[HIGH]).count() == 2
    assert to_multiset(sandbox.read_branches(tables)) == expected_labels(1, 2, 3, 4, 5)
    emoticons = {1: ":(", 2: ":(", 3: ":(", 4: ":)", 5: ":)"}
    assert logged() == sorted(
        f'The customer was "{SCALE[mark]}" {emoticon}'
        for mark, emoticon in emoticons.items()
    )


def test_log_sampling_does_not_drop_output_rows(sandbox, inbox, scale, tables, logged):
    inbox.deliver(make_messages("1", "5"))
    start_routing(
        inbox.stream(), scale, tables, sandbox.checkpoint, log_rates={LOW: 1, HIGH: 0}
    ).awaitTermination()
    assert to_multiset(sandbox.read_branches(tables)) == expected_labels(1, 5)
    assert logged() == ['The customer was "Dissatisfied" :(']


def test_unmatched_and_invalid_messages_are_written_unchanged_to_configured_tables(
    sandbox, inbox, scale, tables
):
    messages = make_messages("1", "6", "x", None)
    inbox.deliver(messages)
    dead_letter_tables = sandbox.empty_tables([UNMATCHED, INVALID], MESSAGE_SCHEMA)
    start_routing(
        inbox.stream(),
        scale,
        tables | dead_letter_tables,
        sandbox.checkpoint,
        log=False,
    ).awaitTermination()
    assert [
        to_multiset(sandbox.read(table)) for table in dead_letter_tables.values()
    ] == [to_multiset(messages[1:2]), to_multiset(messages[2:])]


def test_strict_routing_writes_no_rows_from_batch_with_invalid_payload(
    sandbox, inbox, scale, tables
):
    inbox.deliver(make_messages("1", "5", "5 "))
    with pytest.raises(StreamingQueryException, match="not_integer"):
        start_routing(
            inbox.stream(), scale, tables, sandbox.checkpoint, strict=True, log=False
        ).awaitTermination()
    assert sandbox.read_branches(tables).isEmpty()
    start_routing(
        inbox.stream(), scale, tables, sandbox.checkpoint, log=False
    ).awaitTermination()
    assert to_multiset(sandbox.read_branches(tables)) == expected_labels(1, 5)


def test_invalid_configuration_is_rejected_before_stream_starts(
    spark, sandbox, inbox, scale, tables
):
    with pytest.raises(DestinationError):
        start_routing(
            inbox.stream(), scale, tables | {HIGH: "no_such_table"}, sandbox.checkpoint
        )
    with pytest.raises(DestinationError):
        start_routing(
            inbox.stream(),
            scale,
            tables | {HIGH: sandbox.empty_table("mark int")},
            sandbox.checkpoint,
        )
    with pytest.raises(ValueError, match="no branches named"):
        start_routing(
            inbox.stream(), scale, {"middle": tables[LOW]}, sandbox.checkpoint
        )
    with pytest.raises(InvalidLookupError):
        start_routing(
            inbox.stream(), spark.read.parquet(scale, scale), tables, sandbox.checkpoint
        )
    assert not spark.streams.active


def test_routing_is_at_least_once_after_failure_between_writes(
    sandbox, inbox, scale, tables, fail_next_append
):
    inbox.deliver(make_messages("1", "2", "4", "5"))
    fail_next_append(tables[HIGH])
    with pytest.raises(StreamingQueryException, match="made to fail"):
        start_routing(
            inbox.stream(), scale, tables, sandbox.checkpoint, log=False
        ).awaitTermination()
    start_routing(
        inbox.stream(), scale, tables, sandbox.checkpoint, log=False
    ).awaitTermination()
    assert to_multiset(sandbox.read_branches(tables)) == expected_labels(
        1, 1, 2, 2, 4, 5
    )


@pytest.mark.parametrize("layout", [None, "writer_id, batch_id"])
def test_exactly_once_destinations_recover_without_loss_or_duplicates(
    sandbox, inbox, scale, fail_next_append, layout
):
    tables = sandbox.empty_tables([LOW, HIGH], EXACTLY_ONCE_SCHEMA, layout)

    def run_stream(checkpoint=sandbox.checkpoint):
        destinations = {
            name: ExactlyOnceDestination(table, ID_AND_LABEL_COLUMNS)
            for name, table in tables.items()
        }
        start_routing(
            inbox.stream(), scale, destinations, checkpoint, log=False
        ).awaitTermination()

    def read_labels():
        return to_multiset(sandbox.read_branches(tables).select("route", "mark"))

    inbox.deliver(make_messages("1", "4") * 2)
    fail_next_append(tables[HIGH])
    with pytest.raises(StreamingQueryException, match="made to fail"):
        run_stream()
    assert read_labels() == expected_labels(1, 1)

    inbox.deliver(make_messages("1", "5"))
    for _ in range(2):
        run_stream()
        assert read_labels() == expected_labels(1, 1, 1, 4, 4, 5)

    run_stream(f"{sandbox.folder}/another-checkpoint")
    assert read_labels() == expected_labels(*[1, 1, 1, 4, 4, 5] * 2)


def test_redeliveries_are_deduplicated_across_batches_and_failures(
    sandbox, inbox, scale, fail_next_append, either_size
):
    tables = sandbox.empty_tables([LOW, HIGH], DISTINCT_SCHEMA, "publish_day")
    invalid_table = sandbox.empty_table(MESSAGE_SCHEMA)

    def run_stream():
        stream_df, (low_table, high_table) = inbox.stream(), tables.values()
        start_distinct_routing(
            stream_df,
            scale,
            low_table,
            high_table,
            sandbox.checkpoint,
            invalid_table=invalid_table,
        ).awaitTermination()

    first = make_message(1, "1")
    second = make_message(2, "5", 3 * MINUTES_PER_DAY)
    inbox.deliver([first, first, second])
    fail_next_append(tables[HIGH])
    with pytest.raises(StreamingQueryException, match="made to fail"):
        run_stream()
    inbox.deliver(
        [
            make_message(3, "1", 400 * MINUTES_PER_DAY),
            second,
            first,
            make_message(4, "x"),
        ]
    )
    run_stream()
    assert to_multiset(
        sandbox.read_branches(tables).select("route", "message_id")
    ) == to_multiset([(LOW, 1), (HIGH, 2), (LOW, 3)])
    assert to_multiset(sandbox.read(invalid_table)) == to_multiset(
        [make_message(4, "x")]
    )


def test_batch_merge_can_be_retried_after_failure_between_writes(
    spark, sandbox, scale, fail_next_append
):
    tables = sandbox.empty_tables([LOW, HIGH], MERGED_SCHEMA, "publish_day")
    messages_df = create_messages_df(spark, make_messages("1", "5") * 2)
    fail_next_append(tables[HIGH])
    with pytest.raises(OSError, match="made to fail"):
        merge_time_range(messages_df, scale, *tables.values(), run_number=1)
    merge_time_range(messages_df, scale, *tables.values(), run_number=2)
    assert to_multiset(
        sandbox.read_branches(tables).select("route", "run_number")
    ) == to_multiset([(LOW, 1), (HIGH, 2)])


def test_dead_letter_replay_is_idempotent(spark, sandbox, scale):
    tables = sandbox.empty_tables([LOW, HIGH, UNMATCHED, INVALID], REPLAYED_SCHEMA)
    for _ in range(2):
        replay_dead_letters(
            create_messages_df(spark, make_messages("1", " 2", '"4.0"', "6\n", "x")),
            scale,
            tables,
        )
    output_df = sandbox.read_branches(tables).select("route", "payload", "mark")
    assert to_multiset(output_df) == to_multiset(
        [
            (LOW, " 2", 2),
            (HIGH, '"4.0"', 4),
            (UNMATCHED, "6\n", 6),
            (INVALID, "x", None),
        ]
    )


def test_repaired_messages_can_be_written_to_standard_destinations(
    spark, sandbox, scale, tables
):
    destinations = {
        name: Destination(table, LABEL_ONLY_COLUMNS) for name, table in tables.items()
    }
    replay_dead_letters(
        create_messages_df(spark, make_messages(" 2", "5.0", "5") * 2),
        scale,
        destinations,
    )
    assert to_multiset(sandbox.read_branches(tables)) == expected_labels(2, 5)


def test_scale_updates_apply_only_after_restart(spark, sandbox, inbox, scale, tables):
    scale_table = sandbox.table_of(spark.read.parquet(scale))
    query = start_routing(
        inbox.stream(),
        scale_table,
        tables,
        sandbox.checkpoint,
        log=False,
        every="10 milliseconds",
    )
    spark.sql(f"INSERT OVERWRITE {scale_table} VALUES (1, 'Reworded')")
    inbox.deliver(make_messages("1", "5"))
    query.processAllAvailable()
    query.stop()
    assert to_multiset(sandbox.read_branches(tables)) == expected_labels(1, 5)

    inbox.deliver(make_messages("1", "5"))
    start_routing(
        inbox.stream(), scale_table, tables, sandbox.checkpoint, log=False
    ).awaitTermination()
    assert to_multiset(sandbox.read_branches(tables)) == expected_labels(
        1, 5
    ) + to_multiset([(LOW, "Reworded"), (HIGH, None)])


def test_refreshing_lookup_applies_valid_updates_at_refresh_interval(
    spark, sandbox, inbox, scale_of
):
    scale_table = sandbox.table_of(scale_of(*SCALE.items()))
    table = sandbox.empty_table(
        "message_id bigint, satisfaction string, lookup_version int"
    )
    now = 0
    lookup = RefreshingLookup(
        lambda: load_scale(spark, scale_table), timedelta(seconds=60), clock=lambda: now
    )
    destinations = {
        LOW: Destination(table, ["message_id", "satisfaction", "lookup_version"])
    }
    query = start_routing(
        inbox.stream(),
        lookup,
        destinations,
        sandbox.checkpoint,
        log=False,
        every="10 milliseconds",
    )

    steps = [
        (59, scale_of((1, "Too early")), "Dissatisfied", 1, False),
        (60, scale_of((1, "Second")), "Second", 2, False),
        (120, scale_of((1, "Second")), "Second", 2, False),
        (180, scale_of((1, "Repeated"), (1, "key")), "Second", 2, True),
        (240, scale_of().limit(0), "Second", 2, True),
        (300, scale_of((1, "Third")), "Third", 3, False),
    ]
    for now, scale_df, expected_label, expected_version, is_rejected in steps:
        scale_df.write.insertInto(scale_table, overwrite=True)
        inbox.deliver([make_message(now, "1")])
        query.processAllAvailable()
        assert to_multiset(
            sandbox.read(table).filter(f"message_id = {now}")
        ) == to_multiset([(now, expected_label, expected_version)])
        assert isinstance(lookup.last_error, InvalidLookupError) == is_rejected


def test_restarted_text_feed_reads_only_new_files(
    spark, sandbox, scale, tables, tmp_path
):
    for filename, content in (("a.txt", "1\n1\n 2\n"), ("b.txt", "1\n5")):
        (tmp_path / filename).write_text(content)
        stream_df = text_stream(spark, str(tmp_path))
        start_routing(
            stream_df, scale, tables, sandbox.checkpoint, log=False
        ).awaitTermination()
    assert to_multiset(sandbox.read_branches(tables)) == expected_labels(1, 1, 1, 5)


def test_rule_routing_snapshots_rules_at_startup_and_requires_table_per_route(
    spark, sandbox, inbox, scale
):
    live_rules = [
        (1, "live", 1, "urgent", [1]),
        (2, "live", 2, "rest", [1, 2]),
        (3, "live", 3, "unused", None),
    ]
    rules_table = sandbox.table_of(
        create_df(spark, live_rules, TABLE_SCHEMAS["route_rules"])
    )
    tables = sandbox.empty_tables(["urgent", "rest", "unused"], "mark int")

    def start_stream(routes, trigger_interval=None):
        stream_df = inbox.stream()
        destinations = {name: Destination(tables[name], ["mark"]) for name in routes}
        return start_rule_routing(
            stream_df,
            scale,
            spark.table(rules_table),
            destinations,
            sandbox.checkpoint,
            every=trigger_interval,
        )

    with pytest.raises(DestinationError, match="unused"):
        start_stream(["urgent", "rest"])
    query = start_stream(tables, "10 milliseconds")
    spark.sql(f"INSERT INTO {rules_table} VALUES (4, 'live', 0, 'urgent', array(2))")
    inbox.deliver(make_messages("1", "2", "3"))
    query.processAllAvailable()
    query.stop()
    inbox.deliver(make_messages("2"))
    start_stream(tables).awaitTermination()
    assert to_multiset(sandbox.read_branches(tables)) == to_multiset(
        [("urgent", 1), ("rest", 2), ("urgent", 2)]
    )


def test_rule_set_supports_large_number_of_routes(spark):
    rules_df = spark.range(25_000).selectExpr(
        "'live' AS rule_set", "string(id) AS route"
    )
    assert len(get_rule_routes(rules_df, "live")) == 25_000


def test_segmenting_resumes_after_strict_mode_failure(
    spark, sandbox, inbox, either_size
):
    respondents_df = spark.range(100).selectExpr(
        "id AS respondent_id", "nullif(string(id), '2') AS segment"
    )
    table = sandbox.empty_table(SEGMENTED_SCHEMA)
    with pytest.raises(InvalidLookupError, match="repeated_key"):
        start_segmenting(
            inbox.stream(),
            respondents_df.union(respondents_df),
            table,
            sandbox.checkpoint,
        )

    inbox.deliver(
        [
            make_message(i, "x", respondent_id=respondent_id)
            for i, respondent_id in enumerate([1, 2, 404, None])
        ]
    )
    with pytest.raises(StreamingQueryException, match="no entry"):
        start_segmenting(
            inbox.stream(), respondents_df, table, sandbox.checkpoint, strict=True
        ).awaitTermination()
    start_segmenting(
        inbox.stream(), respondents_df, table, sandbox.checkpoint
    ).awaitTermination()
    assert to_multiset(sandbox.read(table)) == to_multiset(
        [(0, "1", True), (1, None, True), (2, None, False), (3, None, False)]
    )


def test_streaming_append_preserves_existing_rows(spark, sandbox, inbox):
    table = sandbox.table_of(
        create_df(spark, [("earlier", 0)], "route string, message_id bigint")
    )
    inbox.deliver(make_messages("new"))
    stream_df = inbox.stream().selectExpr("message_id", "payload AS route")
    start_append(stream_df, table, sandbox.checkpoint).awaitTermination()
    assert to_multiset(sandbox.read(table)) == to_multiset([("earlier", 0), ("new", 1)])
