"""Tests that estimates stay within their error bounds when compared with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from markroute.plans.risk import LowMarkModel
from markroute.queries import batches, estimates
from markroute.queries.dataset import read_tables
from markroute.queries.shared_sql import WITH_MESSAGES
from markroute.streaming.counts import HotKeys
from tests.odd_data import make_edge_case_tables
from tests.support import START, to_multiset, connect_duckdb, write_tables


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_query(folder, query):
    with connect_duckdb(folder) as connection:
        return connection.sql(f"{WITH_MESSAGES} {query}").fetchall()


def assert_hot_keys_within_bounds(hot_key_rows, ids_by_column):
    assert {row.key_name for row in hot_key_rows} <= set(ids_by_column)
    for column, ids in ids_by_column.items():
        counts = Counter(key for key in ids if key is not None)
        approx_counts = {
            row.key_value: row.approx_rows
            for row in hot_key_rows
            if row.key_name == column
        }
        assert {
            key for key, count in counts.items() if count >= 0.005 * counts.total()
        } <= set(approx_counts)
        for key, estimate in approx_counts.items():
            assert abs(estimate - counts[key]) <= 0.0025 * counts.total() <= counts[key]


def test_approx_distinct_respondents_are_within_five_percent(spark, folder):
    exact_counts = run_exact_query(
        folder,
        """SELECT route, publish_time::DATE AS day, count(*), count(DISTINCT respondent_id) FROM routed
        WHERE respondent_id IS NOT NULL GROUP BY GROUPING SETS ((route, day), (route))""",
    )
    approx_counts = {
        row[:2]: row[2:]
        for row in estimates.approx_distinct_respondents(spark, folder).collect()
    }
    assert len(approx_counts) == len(exact_counts)
    for route, day, n_rows, n_respondents in exact_counts:
        assert approx_counts[route, day] == (
            n_rows,
            pytest.approx(n_respondents, rel=0.05, abs=2),
        )


def test_lag_quantiles_are_observed_values_within_rank_error(spark, folder):
    lag_expr = "epoch_us(publish_time) - epoch_us(graded_at)"
    lags_by_channel = dict(
        run_exact_query(
            folder,
            f"SELECT channel, list({lag_expr}) FROM messages WHERE graded_at IS NOT NULL GROUP BY ALL",
        )
    )
    quantile_rows = estimates.approx_publish_lag_quantiles(spark, folder).collect()
    assert to_multiset(row[:2] for row in quantile_rows) == to_multiset(
        (channel, len(lags)) for channel, lags in lags_by_channel.items()
    )
    for channel, count, *quantiles in quantile_rows:
        lags = sorted(lags_by_channel[channel])
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(lags)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert bisect_left(lags, quantile) <= (probability + 0.002) * count
            assert bisect_right(lags, quantile) >= (probability - 0.002) * count


def test_detects_hot_keys(spark, folder):
    key_columns = ("outlet_id", "respondent_id")
    ids_by_column = {
        column: [
            key for (key,) in run_exact_query(folder, f"SELECT {column} FROM parsed")
        ]
        for column in key_columns
    }
    assert_hot_keys_within_bounds(
        estimates.approx_hot_keys(spark, folder).collect(), ids_by_column
    )


def test_hot_keys_stay_within_bounds_across_restarts_with_more_ids_than_counters(
    spark, inbox, tmp_path
):
    initial_skewed_ids = [-1] * 150 + list(range(1000))
    near_threshold_ids = [
        -key for key in range(2, 40) for _ in range(250 + 5 * key)
    ] + list(range(1000, 60_000))
    delivered_ids = []
    for ids in (initial_skewed_ids, near_threshold_ids[::2], near_threshold_ids[:0:-2]):
        inbox.deliver((0, START, None, None, key, None, None) for key in ids)
        delivered_ids += ids
        hot_keys = HotKeys(spark, f"{tmp_path}/live")
        hot_keys.start(inbox.stream()).awaitTermination()
        assert_hot_keys_within_bounds(
            hot_keys.read().collect(), {"respondent_id": delivered_ids}
        )


def test_log_sampling_is_deterministic_and_matches_configured_rate(spark, folder):
    rows = to_multiset(batches.sampled_route_log(spark, folder))
    assert to_multiset(batches.sampled_route_log(spark, folder)) == rows
    sampled_ids = {message_id for message_id, _, line in rows if line}
    with connect_duckdb(folder) as connection:
        routed_rows = connection.sql(batches.ROUTED_MESSAGES_SQL).fetchall()
    assert rows == to_multiset(
        (key, route, line if key in sampled_ids else None)
        for key, _, route, _, line in routed_rows
    )
    for mark, route in {row[1:3] for row in routed_rows}:
        ids = {row[0] for row in routed_rows if row[1] == mark}
        expected = len(ids) * batches.LOG_RATES[route]
        assert abs(len(ids & sampled_ids) - expected) <= 5 * math.sqrt(expected) + 1


def test_model_predicts_probability_for_every_holdout_message(spark, folder):
    predictions = estimates.low_mark_risk_model(spark, folder).collect()
    holdout_rows = run_exact_query(
        folder, "SELECT message_id FROM messages WHERE publish_time >= '2025-03-24'"
    )
    assert to_multiset(row[:1] for row in predictions) == to_multiset(holdout_rows)
    assert all(0 < row.p_low < 1 for row in predictions)


def test_model_outperforms_base_rate_on_holdout_messages(spark, data_dir):
    p_low = dict(estimates.low_mark_risk_model(spark, data_dir).collect())
    ((base_rate,),) = run_exact_query(
        data_dir,
        "SELECT avg((mark <= 3)::INT) FROM grades WHERE publish_time < '2025-03-24'",
    )
    holdout_rows = run_exact_query(
        data_dir,
        "SELECT message_id, mark <= 3 FROM grades WHERE publish_time >= '2025-03-24'",
    )

    def log_loss(predict):
        return -sum(
            math.log(predict(key) if is_low else 1 - predict(key))
            for key, is_low in holdout_rows
        )

    assert log_loss(p_low.get) <= 0.9 * log_loss(lambda _: base_rate)


def test_scores_are_independent_of_holdout_payloads_and_query_plan(
    spark, odd_dir, tmp_path, request
):
    expected = dict(estimates.low_mark_risk_model(spark, odd_dir).collect())
    tables = make_edge_case_tables()
    modified_messages = [
        (*row[:2], "1", *row[3:]) if row[0] in expected else row
        for row in tables["grade_messages"]
    ]
    modified_dir = write_tables(
        tmp_path, tables | {"grade_messages": modified_messages}
    )
    request.getfixturevalue("as_if_large")
    assert dict(
        estimates.low_mark_risk_model(spark, modified_dir).collect()
    ) == pytest.approx(expected)


def test_model_scores_match_after_save_and_load(spark, odd_dir, tmp_path):
    messages_df, outlets_df, respondents_df = read_tables(
        spark, odd_dir, "grade_messages", "outlets", "respondents"
    )
    trained_model = LowMarkModel.train(
        messages_df, outlets_df, respondents_df, f"{tmp_path}/model"
    )
    unseen_df = messages_df.drop("payload").withColumn(
        "outlet_id", F.col("outlet_id") + 5
    )
    assert to_multiset(
        LowMarkModel.load(spark, f"{tmp_path}/model").score(unseen_df)
    ) == to_multiset(trained_model.score(unseen_df))
