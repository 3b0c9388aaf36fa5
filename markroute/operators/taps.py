"""Pass-through operators (taps) that log rows to the executor logs at INFO level.

Taps are lazy like any other transformation: rows are logged each time they are computed, so a second action
or a task retry logs them again. Log lines are built in the JVM and are the only data sent to Python.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markroute.functions.lines import fill_route_template, fill_template, is_sampled

ROW_LOGGER = "markroute.rows"


def log_lines(df: DataFrame, line: Column) -> DataFrame:
    """Add a ``line`` column and log its non-null values. No rows are dropped."""
    # Log inside an always-true filter so the UDF is not pruned when nothing downstream reads the column.
    return df.withColumn("line", line).filter(
        _make_line_logger(ROW_LOGGER)("line").isNull()
    )


def log_tap(df: DataFrame, template: str, column: str) -> DataFrame:
    """Log every row using ``template``, formatted with the value of ``column``."""
    return log_lines(df, fill_template(template, F.col(column)))


def route_log_tap(
    routed: DataFrame, templates: Mapping[str, str], column: str
) -> DataFrame:
    """Log every row using its branch's template. Branches without a template are not logged."""
    return log_lines(
        routed, fill_route_template(templates, F.col("route"), F.col(column))
    )


def sampled_route_log_tap(
    routed: DataFrame,
    templates: Mapping[str, str],
    column: str,
    rates: Mapping[str, float],
    id_col: str,
) -> DataFrame:
    """Log a deterministic sample of each branch. Rows sharing an ``id_col`` value are all logged or all skipped."""
    if not all(0 <= rate <= 1 for rate in rates.values()):
        raise ValueError(f"Sampling rates must lie from 0 to 1: {dict(rates)}")
    rate = F.coalesce(
        *(F.when(F.col("route") == name, rate) for name, rate in rates.items()),
        F.lit(0.0),
    )
    line = fill_route_template(templates, F.col("route"), F.col(column))
    return log_lines(routed, F.when(is_sampled(F.col(id_col), rate), line))


def _make_line_logger(logger_name: str) -> Callable[[str], Column]:
    """Build a UDF that logs batches of lines. It is pickled by value, so executors do not need this package.

    If the executor's Python logger has a handler, each line is emitted as a log record. Otherwise lines are
    written directly to the executor's stderr, which is much cheaper than creating a record per line.
    """

    def log_batch(lines: pa.Array) -> pa.Array:
        logger = logging.getLogger(logger_name)
        if logger.level == logging.NOTSET:
            logger.setLevel(logging.INFO)
        if logger.hasHandlers():
            for line in lines.drop_null().to_pylist():
                logger.info(line)
        elif logger.isEnabledFor(logging.INFO):
            prefix = f"{time.strftime('%y/%m/%d %H:%M:%S')} INFO {logger_name}: "
            records = pc.binary_join_element_wise(
                prefix, lines.drop_null().cast(pa.string()), "\n", ""
            )
            # Pipe writes of up to 4096 bytes are atomic, so lines from concurrent tasks are not garbled.
            with open(2, "wb", buffering=4096, closefd=False) as stderr:
                stderr.writelines(
                    records.cast(pa.binary()).to_numpy(zero_copy_only=False)
                )
        return pa.nulls(len(lines), pa.bool_())

    return F.arrow_udf(log_batch, "boolean").asNondeterministic()
