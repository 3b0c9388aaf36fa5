"""Jobs with approximate results. They have no reference SQL; the tests check their error bounds instead."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markroute.functions.times import utc_literal
from markroute.plans.estimates import publish_lag_quantiles, respondents_reached
from markroute.plans.risk import LowMarkModel
from markroute.queries.dataset import read_table, read_tables, stream_table
from markroute.storage import new_scratch_path
from markroute.streaming.counts import HotKeys


def approx_distinct_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct respondents per branch and day. Rows with a null day hold the overall estimates."""
    return respondents_reached(read_table(spark, data_dir, "grade_messages"))


def approx_publish_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate publish lag quantiles per channel, to show how late messages can arrive."""
    return publish_lag_quantiles(read_table(spark, data_dir, "grade_messages"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the outlets and accounts that make up at least 0.5% of the stream, without keeping a count per id."""
    hot_keys = HotKeys(spark, new_scratch_path(spark, "hot-keys"))
    hot_keys.start(stream_table(spark, data_dir, "grade_messages")).awaitTermination()
    return hot_keys.read()


def low_mark_risk_model(
    spark: SparkSession, data_dir: str, score_from: datetime = datetime(2025, 3, 24)
) -> DataFrame:
    """Train on messages published before ``score_from``, and predict the probability of a low mark for the rest."""
    messages, outlets, respondents = read_tables(
        spark, data_dir, "grade_messages", "outlets", "respondents"
    )
    is_training = F.col("publish_time") < utc_literal(score_from)
    model = LowMarkModel.train(
        messages.filter(is_training),
        outlets,
        respondents,
        new_scratch_path(spark, "model"),
    )
    return model.score(messages.filter(~is_training))
