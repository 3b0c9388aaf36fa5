"""Test rebuilding date ranges from the archive and erasing accounts, including retries after partial failures."""

from datetime import date

import pytest

from markroute.plans import repairs
from markroute.plans.grades import publish_day
from markroute.sinks.append import DestinationError
from markroute.sinks.rewrite import replace_days
from markroute.sources.schemas import TABLE_SCHEMAS
from markroute.sources.tables import table_scan
from tests.support import to_multiset, create_df, make_message, create_messages_df

MINUTES_PER_DAY = 24 * 60
MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2025, 3, day) for day in range(3, 7))
INITIAL_ROWS = [
    (1, MONDAY, "stale"),
    (1, MONDAY, "stale"),
    (2, TUESDAY, "wrong"),
    (99, THURSDAY, "test row"),
]


@pytest.fixture(params=["publish_day", None])
def stores(request, spark, sandbox):
    """Create the archive table and the low and high destination tables, and return their names."""
    messages = [
        make_message(1, "1", 0, 7),
        *[make_message(2, "5", MINUTES_PER_DAY, 8)] * 2,
        make_message(3, "3", 2 * MINUTES_PER_DAY, None),
    ]
    archive_df = create_messages_df(spark, messages).select("*", publish_day())
    destination_df = create_df(spark, INITIAL_ROWS, TABLE_SCHEMAS["routed_low"])
    return [
        sandbox.table_of(df, request.param)
        for df in (archive_df, destination_df, destination_df)
    ]


def read_table_rows(spark, table):
    return to_multiset(
        table_scan(spark, table).select("message_id", "publish_day", "mark")
    )


def run_with_injected_failure(monkeypatch, job, failing_table):
    def replace_or_fail(df, table, *days):
        if table == failing_table:
            raise OSError("made to fail")
        replace_days(df, table, *days)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(repairs, "replace_days", replace_or_fail)
        job()
    return job()


def test_failed_rebuild_completes_on_retry_and_preserves_other_days(
    spark, stores, scale, monkeypatch
):
    archive_table, low_table, high_table = stores

    def rebuild():
        repairs.rebuild_days(
            table_scan(spark, archive_table),
            scale,
            low_table,
            high_table,
            TUESDAY,
            THURSDAY,
        )

    run_with_injected_failure(monkeypatch, rebuild, high_table)
    assert read_table_rows(spark, low_table) == to_multiset(
        [*INITIAL_ROWS[:2], (3, WEDNESDAY, "Neutral")]
    )
    assert read_table_rows(spark, high_table) == to_multiset(
        [*INITIAL_ROWS[:2], *[(2, TUESDAY, "Happy")] * 2]
    )


def test_invalid_destination_fails_rebuild_and_erasure_before_any_write(
    spark, sandbox, stores, scale
):
    archive_table, low_table, _ = stores
    for invalid_table in (
        "no_such_table",
        sandbox.empty_table("mark string"),
        low_table,
    ):
        with pytest.raises(DestinationError):
            repairs.rebuild_days(
                table_scan(spark, archive_table),
                scale,
                low_table,
                invalid_table,
                MONDAY,
                THURSDAY,
            )
    with pytest.raises(DestinationError, match="no message_id"):
        repairs.erase_accounts(
            table_scan(spark, archive_table),
            archive_table,
            [low_table, sandbox.empty_table("mark string")],
        )
    assert read_table_rows(spark, low_table) == to_multiset(INITIAL_ROWS)


@pytest.mark.parametrize("stop_at", [0, 2], ids=["the archive", "a destination"])
def test_failed_erasure_completes_on_retry(
    spark, stores, monkeypatch, as_if_large, stop_at
):
    archive_table, *destination_tables = stores

    def erase():
        return repairs.erase_accounts(
            create_df(spark, [(7,), (7,), (None,)], "respondent_id bigint"),
            archive_table,
            destination_tables,
        )

    superseded_paths = run_with_injected_failure(monkeypatch, erase, stores[stop_at])
    assert to_multiset(
        table_scan(spark, archive_table).select("message_id")
    ) == to_multiset([2, 2, 3])
    assert [read_table_rows(spark, table) for table in destination_tables] == [
        to_multiset(INITIAL_ROWS[2:])
    ] * 2
    assert erase() == superseded_paths and len(superseded_paths) >= 3
