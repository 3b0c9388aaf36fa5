"""Tests that timestamp arithmetic is exact and independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from markroute.functions.times import (
    day_overlaps,
    floor_time,
    micros_between,
    in_time_range,
)
from tests.support import to_multiset, create_df

DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 45)
EDGE_CASE_TIMESTAMPS = [
    DST_GAP_TIMESTAMP,
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime.min,
    datetime.max,
]


@pytest.fixture
def moments(spark):
    return create_df(spark, zip(EDGE_CASE_TIMESTAMPS), "at timestamp_ntz")


@pytest.mark.parametrize(
    "width", [timedelta(minutes=30), timedelta(hours=6), timedelta(days=1)]
)
def test_floor_time_returns_window_start(moments, width):
    expected = [ts - (ts - datetime.min) % width for ts in EDGE_CASE_TIMESTAMPS]
    assert to_multiset(moments.select(floor_time(F.col("at"), width))) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "width", [timedelta(0), timedelta(seconds=90), timedelta(minutes=7)]
)
def test_floor_time_rejects_invalid_window_width(moments, width):
    with pytest.raises(ValueError, match="cannot be cut"):
        floor_time(moments.at, width)


def test_micros_between_preserves_precision_across_centuries(spark):
    bounds_df = create_df(
        spark, [(datetime.min, datetime.max)], "first timestamp_ntz, last timestamp_ntz"
    )
    expected_micros = (datetime.max - datetime.min) // timedelta(microseconds=1)
    diffs_df = bounds_df.select(
        micros_between(bounds_df["first"], bounds_df["last"]),
        micros_between(bounds_df["last"], bounds_df["first"]),
    )
    assert to_multiset(diffs_df) == to_multiset([(expected_micros, -expected_micros)])


def test_time_range_includes_start_and_excludes_end(moments):
    bound = datetime(2025, 3, 9, 4, 45, tzinfo=timezone(timedelta(hours=2)))
    assert to_multiset(
        moments.filter(in_time_range(moments.at, bound, None))
    ) == to_multiset([DST_GAP_TIMESTAMP, datetime.max])
    assert moments.filter(in_time_range(moments.at, None, bound)).count() == 2
    assert moments.filter(in_time_range(moments.at, None, None)).count() == 4


@pytest.mark.parametrize(
    "end, last_day",
    [(datetime(2025, 3, 10), 9), (datetime(2025, 3, 10, 0, 0, 0, 1), 10)],
)
def test_day_overlaps_matches_days_intersecting_time_range(spark, end, last_day):
    days_df = create_df(
        spark, [(date(2025, 3, day),) for day in range(7, 13)], "day date"
    )
    overlapping_df = days_df.filter(
        day_overlaps(days_df.day, datetime(2025, 3, 8, 23, 59), end)
    )
    assert to_multiset(overlapping_df) == to_multiset(
        date(2025, 3, day) for day in range(8, last_day + 1)
    )
