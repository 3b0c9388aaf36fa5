"""Approximate aggregations using mergeable sketches, so tasks shuffle bounded-size summaries instead of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markroute.functions.times import micros_between
from markroute.plans.grades import extract_grades, deduplicate_messages, publish_day

# 2**15 HyperLogLog registers give a standard error of 0.6%.
_HLL_PRECISION = 15
# A KLL sketch of this size has a rank error within 0.07% at 99% confidence.
_KLL_SIZE = 4096


def respondents_reached(messages: DataFrame) -> DataFrame:
    """Count deliveries and approximate distinct respondents per route and publish day.

    Rows with a null day are totals across all days. They merge the daily sketches, which avoids a second scan.
    """
    daily_sketches = (
        extract_grades(messages.filter("respondent_id IS NOT NULL"))
        .groupBy("route", publish_day())
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("respondent_id", _HLL_PRECISION).alias("sketch"),
        )
    )
    return daily_sketches.groupingSets(
        [["route", "publish_day"], ["route"]], "route", "publish_day"
    ).agg(
        F.sum("rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_respondents"),
    )


def publish_lag_quantiles(
    messages: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the grading-to-publish lag per channel, in microseconds, as ``lag_p50`` etc.

    Each result is an observed lag. ``percentile_approx`` cannot guarantee this because it uses doubles, which
    lose precision when a producer's clock is off by centuries.
    """
    lag = micros_between(F.col("graded_at"), F.col("publish_time"))
    lags = deduplicate_messages(
        messages.filter("graded_at IS NOT NULL"), "channel", lag.alias("lag")
    )
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    summary = lags.groupBy("channel").agg(
        F.count("*").alias("n_messages"),
        F.kll_sketch_get_quantile_bigint(
            F.kll_sketch_agg_bigint("lag", _KLL_SIZE), ranks
        ).alias("lags"),
    )
    quantiles = (
        F.col("lags")[index].alias(f"lag_p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return summary.select("channel", "n_messages", *quantiles)
