"""Tests for the quality classifier's held-out accuracy and its agreement with the single-node solution."""

import shutil
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from markroute.llm.quality_classifier import (
    compute_document_statistics,
    fit_quality_model,
    fit_isotonic_regression,
    quality_score,
)
from markroute.llm.queries import quality_scores
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import create_arrow_table, to_multiset, create_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def scored(spark, data_dir):
    return {row.doc_id: row for row in quality_scores(spark, data_dir).collect()}


def test_held_out_predictions_are_accurate_and_calibrated(scored, data_dir):
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored.values())
    assert all(row.predicted == (row.score >= 0.3) for row in scored.values())
    labeled_rows = [
        (scored[doc_id], label)
        for doc_id, label in read_stored_rows(data_dir, "labels", "doc_id", "quality")
    ]
    held_out = [(row, label) for row, label in labeled_rows if row.held_out]
    for class_label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row, label in held_out
                    if label == class_label
                ]
            )
            >= 0.9
        )
    assert np.mean([(row.score - label) ** 2 for row, label in held_out]) < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, scored, data_dir, tmp_path):
    shutil.copy(f"{data_dir}/documents.parquet", tmp_path)
    labels = read_stored_rows(data_dir, "labels", "doc_id", "quality")
    flipped_labels = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in labels
    ]
    pq.write_table(
        create_arrow_table(flipped_labels, LABELS_SCHEMA), tmp_path / "labels.parquet"
    )
    assert to_multiset(quality_scores(spark, str(tmp_path))) == to_multiset(
        map(tuple, scored.values())
    )


def test_distributed_fit_satisfies_ridge_normal_equations(spark):
    rows = [
        (n, generate_text(n, 20 + n).replace(" ", " | " if n % 4 == 0 else " "))
        for n in range(120)
    ]
    statistics = compute_document_statistics(create_documents_df(spark, rows, 5))
    labels = create_df(spark, [(n, int(n % 4 > 0)) for n in range(120)], LABELS_SCHEMA)
    model = fit_quality_model(statistics, labels, n_features=32, penalty=0.5)
    table = statistics.toArrow()
    features = model.features(table["statistics"].combine_chunks())
    targets = table["doc_id"].to_numpy() % 4 > 0
    assert features.T @ (targets - features @ model.weights) == pytest.approx(
        0.5 * model.weights, abs=1e-8
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(8, 1)], [(8, 1), (8, 0), (11, 1), (13, 0), (14, None), (None, 1), (77, 0)]],
)
def test_scores_every_row_with_edge_case_documents_and_labels(spark, labels):
    statistics = compute_document_statistics(
        with_clashing_columns(create_documents_df(spark, make_edge_case_documents()))
    )
    model = fit_quality_model(statistics, create_df(spark, labels, LABELS_SCHEMA))
    scores = statistics.select("doc_id", quality_score(model)).collect()
    assert to_multiset(doc_id for doc_id, _ in scores) == to_multiset(
        doc_id for doc_id, _ in make_edge_case_documents()
    )
    assert all(0 <= score <= 1 if labels else score == 0.5 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2]


def test_empty_input_returns_no_scores(spark):
    statistics = compute_document_statistics(create_documents_df(spark, []))
    assert (
        statistics.select(
            quality_score(
                fit_quality_model(statistics, create_df(spark, [], LABELS_SCHEMA))
            )
        ).collect()
        == []
    )


def test_isotonic_regression_pools_adjacent_violators():
    points = [(0.4, 3, 3), (0.1, 0, 2), (0.2, 1, 1), (0.3, 0, 3)]
    assert fit_isotonic_regression(points) == ([0.1, 0.2, 0.3, 0.4], [0, 0.25, 0.25, 1])
