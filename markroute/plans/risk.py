"""Predict the probability of a low mark without using the payload, so unparseable grades can still be prioritised.

The model is additive in log-odds: an intercept plus effects for the channel, outlet and respondent. Each
effect is fitted to the residuals of the previous ones using one Newton step with a ridge penalty, which
shrinks keys with little history towards their peer group: outlets of the same kind, or respondents in the same
segment. One effect per respondent is far too many for a coefficient vector, so effects are stored as
tables: fitting is an aggregation, and scoring is a lookup join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markroute.operators.joins import join_many_to_one, estimate_size_bytes
from markroute.plans.grades import extract_grades, deduplicate_messages
from markroute.storage import cached, materialize_with_metrics

# Message columns used as features, in fitting order.
FEATURES = ("channel", "outlet_id", "respondent_id")

# Keeps probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 12.0


class FeatureEffects:
    """The saved effects table for one feature. Its size is estimated once and reused by every later join."""

    def __init__(self, table: DataFrame):
        self.table = table
        self.size = estimate_size_bytes(table)


@dataclass(frozen=True)
class LowMarkModel:
    """A model saved in a directory: one Parquet effects table per feature, plus the intercept, written last."""

    base: float
    effects: dict[str, FeatureEffects]

    @classmethod
    def train(
        cls,
        messages: DataFrame,
        outlets: DataFrame,
        respondents: DataFrame,
        path: str,
        *,
        ridge: float = 3.0,
    ) -> LowMarkModel:
        """Fit the model on messages with a low or high mark and save it to the new directory ``path``."""
        labelled = _with_normalized_channel(
            deduplicate_messages(extract_grades(messages), *FEATURES, "is_low")
        ).drop("message_id")
        examples, class_counts = materialize_with_metrics(
            labelled,
            "examples",
            low=F.count_if("is_low"),
            high=F.count_if(~F.col("is_low")),
        )
        model = cls(
            math.log((class_counts["low"] + 1) / (class_counts["high"] + 1)), {}
        )
        peer_groups = {
            "outlet_id": outlets.select(
                "outlet_id", _normalize_text("outlet_kind").alias("peers")
            ),
            "respondent_id": respondents.select(
                "respondent_id", _normalize_text("segment").alias("peers")
            ),
        }
        for key in FEATURES:
            residuals = _aggregate_residuals(
                model._with_probability(examples, examples), key
            )
            model.effects[key] = FeatureEffects(
                _fit_effects(
                    residuals, key, peer_groups.get(key), ridge, f"{path}/{key}"
                )
            )
        _write_and_reload(
            messages.sparkSession.range(0, 1, 1, 1).select(
                F.lit(model.base).alias("log_odds")
            ),
            f"{path}/base",
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LowMarkModel:
        intercept = spark.read.parquet(f"{path}/base").first().log_odds
        return cls(
            intercept,
            {
                key: FeatureEffects(spark.read.parquet(f"{path}/{key}"))
                for key in FEATURES
            },
        )

    def score(self, messages: DataFrame) -> DataFrame:
        """Return the low-mark probability ``p_low`` for each ``message_id``. Null and unknown keys have no effect."""
        features = _with_normalized_channel(deduplicate_messages(messages, *FEATURES))
        return self._with_probability(
            features, _with_normalized_channel(messages)
        ).select("message_id", "p_low")

    def _with_probability(self, df: DataFrame, traffic: DataFrame) -> DataFrame:
        log_odds = F.lit(self.base)
        for key, effects in self.effects.items():
            effects_df = effects.table.withColumnRenamed("effect", f"{key}_effect")
            df = join_many_to_one(
                df, effects_df, [key], size=effects.size, traffic=traffic
            )
            log_odds += F.zeroifnull(f"{key}_effect")
        clipped_log_odds = F.least(
            F.greatest(log_odds, F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS)
        )
        return df.withColumn("p_low", 1 / (1 + F.exp(-clipped_log_odds)))


def _aggregate_residuals(scored: DataFrame, key: str) -> DataFrame:
    """Sum the residuals (``surplus``, observed minus predicted low grades) and variances (``weight``) per key."""
    p_low = F.col("p_low")
    residual_sum = F.sum(F.col("is_low").cast("double") - p_low).alias("surplus")
    return (
        scored.dropna(subset=key)
        .groupBy(key)
        .agg(residual_sum, F.sum(p_low * (1 - p_low)).alias("weight"))
    )


def _fit_effects(
    residuals: DataFrame,
    key: str,
    peer_groups: DataFrame | None,
    ridge: float,
    path: str,
) -> DataFrame:
    """Fit and save each key's effect. Peer groups are joined to the per-key residuals, never to the messages."""
    residual = F.zeroifnull("surplus")
    weight = F.zeroifnull("weight")
    if peer_groups is None:
        return _write_and_reload(
            residuals.select(key, (residual / (weight + ridge)).alias("effect")), path
        )
    with cached(residuals.join(peer_groups, key, "full")) as members:
        group_effects = members.groupBy("peers").agg(
            (F.sum(residual) / (F.sum(weight) + ridge)).alias("shared")
        )
        prior = F.zeroifnull("shared")
        effect = prior + (residual - weight * prior) / (weight + ridge)
        return _write_and_reload(
            join_many_to_one(members, group_effects, ["peers"]).select(
                key, effect.alias("effect")
            ),
            path,
        )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _normalize_text(column_name: str) -> Column:
    return F.lower(F.trim(column_name))


def _with_normalized_channel(df: DataFrame) -> DataFrame:
    return df.withColumn("channel", _normalize_text("channel"))
