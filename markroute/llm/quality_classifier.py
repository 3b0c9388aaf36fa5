"""Score document quality with kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting needs only the normal
equations, which are accumulated per partition. Isotonic regression then calibrates ridge scores into probabilities.
It is fitted to leave-one-out scores, so both steps can use every labelled document without label leakage.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markroute.llm.documents import settle, text_or_empty
from markroute.operators.joins import join_salted

_BYTE_CLASSES = {
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>=@^_~\\{}[]",
    "line_breaks": b"\n",
}
STATISTICS = (
    "words",
    "word_length",
    "distinct_words",
    "top_word",
    "distinct_lines",
    "compressed",
    *_BYTE_CLASSES,
)

_ROW_BATCH_SIZE = 2048
# Ridge scores lie around 0 and 1. For calibration they are clipped to these bounds and binned at this step size.
_SCORE_STEP, _SCORE_BOUNDS = 0.001, (-1.0, 2.0)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner product approximates a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), n_features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        inputs = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        cosines = np.sqrt(2 / len(self.phases)) * np.cos(
            inputs @ self.frequencies + self.phases
        )
        return np.column_stack([cosines, np.ones(len(inputs))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic calibration curve from ridge ``scores`` to probabilities (``chances``)."""

    features: FourierFeatures
    weights: np.ndarray
    scores: list[float]
    chances: list[float]

    def predict(self, statistics: pa.Array) -> np.ndarray:
        batch_starts = range(0, len(statistics), _ROW_BATCH_SIZE)
        ridge_scores = [
            self.features(statistics[i : i + _ROW_BATCH_SIZE]) @ self.weights
            for i in batch_starts
        ]
        return np.interp(np.concatenate([[], *ridge_scores]), self.scores, self.chances)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and full-text ``statistics`` for each row, materialized so that the texts are read only once.

    A null text is treated as empty. Ids may be null or duplicated, and other columns are ignored.
    """

    def compute_batch(texts: pa.Array) -> pa.Array:
        class_masks = np.array(
            [
                np.bincount(list(members), minlength=256)
                for members in _BYTE_CLASSES.values()
            ]
        )
        return pa.array(
            [_compute_text_statistics(text.as_py(), class_masks) for text in texts],
            pa.list_(pa.float64()),
        )

    statistics = F.arrow_udf(compute_batch, "array<double>")(
        text_or_empty().cast("binary")
    )
    return settle(docs.select("doc_id", statistics.alias("statistics")), "statistics")


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on all documents with a ``quality`` of 0 or 1 in ``labels``, without sampling.

    Null ids and labels are ignored, and multiple labels for one id are averaged. With no labels, every document
    scores 0.5. The kernel length scales are derived from each statistic's standard deviation over all documents.
    """
    stddevs = statistics.agg(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS)))
    ).first()
    length_scales = np.sqrt(len(STATISTICS)) * np.array(
        [round(stddev or 0, 6) or 1.0 for stddev in stddevs]
    )
    features = FourierFeatures.draw(length_scales, n_features, seed)

    targets = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
    )
    examples = settle(
        join_salted(statistics, targets, ["doc_id"], "inner").select(
            "statistics", "target"
        ),
        "examples",
    )
    moments = _build_normal_equations(examples, features)
    if moments is None:
        return QualityModel(features, np.zeros(n_features + 1), [0.0], [0.5])
    gram_inverse = _invert(moments[:, :-1] + penalty * np.eye(n_features + 1))
    weights = gram_inverse @ moments[:, -1]
    return QualityModel(
        features,
        weights,
        *fit_isotonic_regression(
            _leave_one_out_scores(examples, features, weights, gram_inverse)
        ),
    )


def quality_score(model: QualityModel) -> Column:
    """Predict the probability of high quality from the ``statistics`` column. Identical texts get identical scores."""

    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.predict(statistics).round(6))

    return F.arrow_udf(score, "double")("statistics")


def fit_isotonic_regression(
    points: list[tuple[float, float, int]],
) -> tuple[list[float], list[float]]:
    """Run pool adjacent violators (PAVA) on (score, target sum, count) tuples and return the curve's breakpoints."""
    pools: list[tuple[float, float, float, int]] = []
    for score, total, count in sorted(points):
        lower = score
        while pools and pools[-1][2] * count >= total * pools[-1][3]:
            lower, _, prev_total, prev_count = pools.pop()
            total, count = total + prev_total, count + prev_count
        pools.append((lower, score, total, count))
    breakpoints = {
        score: total / count
        for lower, upper, total, count in pools
        for score in (lower, upper)
    }
    return list(breakpoints), list(breakpoints.values())


def _compute_text_statistics(text: bytes, class_masks: np.ndarray) -> list[float]:
    """Compute the ``STATISTICS`` values. Log and square-root transforms keep long tails from dominating distances."""
    word_counts = Counter(text.split())
    lines = [line for line in text.splitlines() if line.strip()]
    n_words = max(word_counts.total(), 1)
    n_bytes = max(len(text), 1)
    class_ratios = (
        class_masks
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes
    )
    return [
        np.log(n_words),
        np.log(n_bytes / n_words),
        len(word_counts) / n_words,
        np.sqrt(max(word_counts.values(), default=0) / n_words),
        len(set(lines)) / max(len(lines), 1),
        min(1.0, len(zlib.compress(text, 1)) / n_bytes),
        *np.sqrt(class_ratios),
    ]


def _invert(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix by Gauss-Jordan elimination. ``numpy.linalg.inv`` can deadlock after a fork."""
    augmented = np.hstack([matrix, np.eye(len(matrix))])
    for i in range(len(matrix)):
        pivot_row = augmented[i] / augmented[i, i]
        augmented -= np.outer(augmented[:, i], pivot_row)
        augmented[i] = pivot_row
    return augmented[:, len(matrix) :]


def _iter_design_blocks(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
            block = batch[start : start + _ROW_BATCH_SIZE]
            yield features(block["statistics"]), block["target"].to_numpy()


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray | None:
    """Return the matrix [Z'Z | Z'y], or None if there are no examples. Partial sums are reduced per matrix row."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = sum(
            z.T @ np.column_stack([z, y])
            for z, y in _iter_design_blocks(batches, features)
        )
        if np.ndim(moments):
            yield pa.record_batch(
                {"row": np.arange(len(moments)), "moments": list(moments)}
            )

    def sum_row(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            batch["moments"]
            .flatten()
            .to_numpy()
            .reshape(batch.num_rows, -1)
            .sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({"row": [key[0].as_py()], "moments": [total]})

    schema = "row bigint, moments array<double>"
    rows = (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("row")
        .applyInArrow(sum_row, schema)
        .collect()
    )
    return np.array([moments for _, moments in sorted(rows)]) if rows else None


def _leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Compute leave-one-out ridge scores in closed form and return a histogram of (score, target sum, count)."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for z, y in _iter_design_blocks(batches, features):
            leverage = ((z @ gram_inverse) * z).sum(axis=1)
            scores = np.clip(
                (z @ weights - leverage * y) / (1 - leverage), *_SCORE_BOUNDS
            )
            yield pa.record_batch(
                {"score": np.round(scores / _SCORE_STEP) * _SCORE_STEP, "target": y}
            )

    scored = examples.mapInArrow(score_partition, "score double, target double")
    return scored.groupBy("score").agg(F.sum("target"), F.count("*")).collect()
