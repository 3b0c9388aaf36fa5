"""Periodic refresh of a lookup table without restarting the stream."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markroute.operators.lookup import InvalidLookupError, Lookup

logger = logging.getLogger(__name__)


class RefreshingLookup(Lookup):
    """Reloads and validates a lookup before the first micro-batch that starts after ``interval`` has elapsed.

    Each batch uses a single version, whose per-run number is added as the ``lookup_version`` column.
    If the table is invalid, unreachable or unexpectedly empty (e.g. during an overwrite), the last good
    version stays in use until the next attempt and ``last_error`` holds the exception. Only the initial load
    raises, since it has no fallback.
    """

    def __init__(
        self,
        load: Callable[[], Lookup],
        interval: timedelta,
        clock: Callable[[], float] = time.monotonic,
    ):
        self._load = load
        self._interval = interval.total_seconds()
        self._clock = clock
        self._lookup = load()
        self._tried_at = clock()
        self.version = 1
        self.last_error: Exception | None = None

    @property
    def is_large(self) -> bool:
        return self._lookup.is_large

    @property
    def is_empty(self) -> bool:
        return self._lookup.is_empty

    def attach(
        self, df: DataFrame, on: str, traffic: DataFrame | None = None
    ) -> DataFrame:
        if df.isStreaming:
            raise ValueError(
                "A refreshing lookup is applied to each micro-batch, inside foreachBatch."
            )
        if self._clock() - self._tried_at >= self._interval:
            self._reload()
        return self._lookup.attach(df, on, traffic).withColumn(
            "lookup_version", F.lit(self.version)
        )

    def _reload(self) -> None:
        self._tried_at = self._clock()
        try:
            new_lookup = self._load()
            if new_lookup.is_empty and not self.is_empty:
                raise InvalidLookupError("The lookup has lost all its entries.")
        except Exception as error:
            self.last_error = error
            logger.warning(
                "Keeping version %d of the lookup, as reloading it failed: %s",
                self.version,
                error,
            )
        else:
            self.last_error = None
            if new_lookup != self._lookup:
                self._lookup = new_lookup
                self.version += 1
