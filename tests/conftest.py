"""Shared fixtures: a single Spark session and common test datasets."""

from __future__ import annotations

import os
import re
import time
import uuid

import pytest
from pyspark.sql import functions as F

from markroute.operators.lookup import MAX_INLINE_ENTRIES
from markroute.operators.taps import log_lines
from markroute.queries.dataset import Sandbox
from markroute.session import (
    BROADCAST_BYTES_KEY,
    ROWS_PER_GROUP_KEY,
    build_session,
    session_settings,
)
from tests.odd_data import make_edge_case_tables
from tests.support import (
    SCALE,
    FileStreamInput,
    create_df,
    standard_error_to,
    write_tables,
)

# Tests read record counts from the event log and do not need these large query plan events.
PLAN_EVENTS = [
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@pytest.fixture(scope="session")
def executor_log(tmp_path_factory):
    return tmp_path_factory.mktemp("logs") / "stderr"


@pytest.fixture(scope="session")
def spark(tmp_path_factory, executor_log):
    """Provide a local Spark session with four cores and one retry per failed task."""
    settings = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(PLAN_EVENTS),
        # Timestamps are UTC in any session time zone. This zone has a DST gap on 2025-03-09, within the data's range.
        "spark.sql.session.timeZone": "America/New_York",
    }
    with standard_error_to(executor_log):
        session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def sandbox(spark):
    with Sandbox(spark) as sandbox:
        yield sandbox
    for query in spark.streams.active:
        query.stop()


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamInput(spark, tmp_path / "inbox")


@pytest.fixture(scope="session")
def scale(spark, tmp_path_factory):
    """Return the path to a five-point scale table that also has labels for marks 0 and 6."""
    scale_dir = write_tables(
        tmp_path_factory.mktemp("scale"), {"mark_scale": list(SCALE.items())}
    )
    return f"{scale_dir}/mark_scale.parquet"


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths by disabling broadcasts and lowering the hot key threshold to 20 rows."""
    with session_settings(spark, {BROADCAST_BYTES_KEY: "-1", ROWS_PER_GROUP_KEY: "20"}):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(params=["inline", "broadcast", "bucketed"])
def scale_of(request, spark):
    """Return a factory that builds a scale table from entries, padded as needed to exercise each lookup strategy."""
    if request.param == "bucketed":
        request.getfixturevalue("as_if_large")
    padding = (
        []
        if request.param == "inline"
        else [(1000 + n, "unused") for n in range(MAX_INLINE_ENTRIES)]
    )
    return lambda *entries: create_df(
        spark, [*padding, *entries], "mark bigint, satisfaction string"
    )


@pytest.fixture
def logged(spark, executor_log):
    """Return a function that reads the lines logged by executors at INFO level since the test started."""

    def read_log_lines():
        # Lines reach the file in order but shortly after their task ends, so log a final marker and wait for it.
        marker = f"marker {uuid.uuid4()}"
        log_lines(spark.range(0, 1, 1, 1), F.lit(marker)).count()
        deadline = time.monotonic() + 60
        while marker not in (text := executor_log.read_text(errors="replace")):
            assert time.monotonic() < deadline
            time.sleep(0.05)
        return re.findall(r"INFO markroute\.rows: (?!marker )(.*)", text)

    start_offset = len(read_log_lines())
    return lambda: sorted(read_log_lines()[start_offset:])
