"""Arithmetic on ``timestamp_ntz`` columns containing UTC timestamps.

``date_trunc`` and ``timestampdiff`` convert these values through the session time zone, shifting any that
fall in a daylight-saving gap. These helpers use interval arithmetic, which is independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def utc_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to ``timestamp_ntz`` in UTC. A cast would use the session time zone."""
    return utc_literal(EPOCH) + F.unix_micros(timestamp) * F.lit(
        timedelta(microseconds=1)
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")


def floor_time(timestamp: Column, interval: timedelta) -> Column:
    """Floor a timestamp to its window start. ``interval`` must be whole minutes and divide a day evenly."""
    minutes, remainder = divmod(interval, timedelta(minutes=1))
    if remainder or minutes <= 0 or timedelta(days=1) % interval:
        raise ValueError(f"A day cannot be cut into whole-minute slots of {interval}.")
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(mins=minute_of_day - minute_of_day % minutes)


def in_time_range(
    timestamp: Column, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether a timestamp is in ``[start, end)``. A bound of ``None`` leaves that side unbounded."""
    start_condition = timestamp >= utc_literal(start) if start else F.lit(True)
    return start_condition & (timestamp < utc_literal(end)) if end else start_condition


def day_overlaps(day: Column, start: datetime | None, end: datetime | None) -> Column:
    """Check whether a date overlaps ``[start, end)``, with bounds as in :func:`in_time_range`."""
    start_condition = day >= utc_literal(start).cast("date") if start else F.lit(True)
    return (
        start_condition & (day <= utc_literal(end - timedelta.resolution).cast("date"))
        if end
        else start_condition
    )
