"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting reduces to one fixed-size
linear system whose normal equations are summed across partitions. Isotonic regression then maps leave-one-out scores
to probabilities. All labelled documents are used, and only fixed-size aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yieldmill.llm.arrays import matrix_to_lists, lists_to_matrix
from yieldmill.llm.frames import (
    binary_labels,
    select_id_and_text,
    split_by_bloom_filter,
)
from yieldmill.llm.statistics import compute_text_statistics
from yieldmill.llm.words import chunk_texts
from yieldmill.operators.matrices import sum_over_batches
from yieldmill.session import materialize_as_table

_BATCH_ROWS = 4096

# Ridge targets are 0 and 1. Calibration uses equal-width bins over this range, plus an overflow bin at each end.
_CALIBRATION_GRID = np.linspace(-0.5, 1.5, 513)


@dataclass(frozen=True)
class FourierFeatures:
    centre: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return feature vectors whose dot products approximate the kernel."""
        angles = (statistics - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1. Null and blank texts are scored as if all their statistics were 0."""
        raw_scores = (
            self.features(_compute_statistics_matrix(texts)) @ self.weights
            + self.base_rate
        )
        return np.interp(raw_scores, self.ridge_scores, self.probabilities)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    n_frequencies: int = 256,
    bandwidth: float = 4.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all documents with a `label` of 0 or 1. Apply it with `scoring.score_documents`.

    `bandwidth` is the kernel bandwidth, in standard deviations of the statistics. Rows are deduplicated by id and
    statistics. If all labels are the same, every score equals that label; with no labels, every score is 0.5.
    """
    examples = _build_training_examples(docs, labels)
    n_statistics = _compute_statistics_matrix(pa.array([""])).shape[1]

    def sum_over_examples(
        aggregate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            return aggregate(
                lists_to_matrix(batch["statistics"], n_statistics),
                batch["label"].to_numpy().astype(float),
            )

        return sum_over_batches(
            examples,
            aggregate_batch,
            aggregate(np.empty((0, n_statistics)), np.empty(0)).shape,
            _BATCH_ROWS,
        )

    counts, sums, sums_of_squares = sum_over_examples(
        lambda x, y: np.array(
            [(np.c_[x, y] ** power).sum(axis=0) for power in range(3)]
        )
    )
    means = sums / np.maximum(counts, 1)
    stddevs = np.sqrt(
        np.maximum(sums_of_squares / np.maximum(counts, 1) - means**2, 1e-4)
    )
    base_rate = means[-1] if counts[-1] else 0.5
    frequencies = np.random.default_rng(seed).normal(
        size=(n_statistics, n_frequencies)
    ) / (bandwidth * stddevs[:-1, None])
    features = FourierFeatures(means[:-1], frequencies)

    def build_normal_equations(statistics: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = features(statistics)
        return np.c_[z.T @ z, z.T @ (y - base_rate)]

    equations = sum_over_examples(build_normal_equations)
    # Avoid `np.linalg.inv`: OpenBLAS's threaded LU can deadlock in a process that has forked, as PySpark's has.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + penalty) @ eigenvectors.T
    weights = inverse @ equations[:, -1]

    def bin_leave_one_out_scores(statistics: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the row count, sum of leave-one-out scores and sum of labels for each calibration bin."""
        z = features(statistics)
        leverage = (z @ inverse * z).sum(axis=1)
        scores = (z @ weights + base_rate - leverage * y) / (1 - leverage)
        return np.array(
            [
                np.bincount(
                    np.digitize(scores, _CALIBRATION_GRID),
                    w,
                    len(_CALIBRATION_GRID) + 1,
                )
                for w in (None, scores, y)
            ]
        )

    bin_totals = sum_over_examples(bin_leave_one_out_scores)
    n_rows, score_sums, n_positives = (
        bin_totals[:, bin_totals[0] > 0]
        if counts[-1]
        else np.array([[1], [base_rate], [base_rate]])
    )
    return QualityModel(
        features,
        weights,
        base_rate,
        score_sums / n_rows,
        fit_isotonic(n_positives / n_rows, n_rows),
    )


def fit_isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the closest non-decreasing sequence, using the pool adjacent violators algorithm (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights):
        total, size = value * weight, 1
        while pools and pools[-1][0] / pools[-1][1] > total / weight:
            total, weight, size = (
                a + b for a, b in zip(pools.pop(), (total, weight, size))
            )
        pools.append((total, weight, size))
    return np.repeat(
        [total / weight for total, weight, _ in pools], [size for *_, size in pools]
    )


def _compute_statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `statistics` and `label` per labelled document. Statistics are computed map-side to avoid shuffling text."""

    def compute_statistics(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_texts(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "statistics": matrix_to_lists(
                        _compute_statistics_matrix(chunk["text"])
                    ),
                }
            )

    labels = materialize_as_table(binary_labels(labels))
    candidate_docs, _ = split_by_bloom_filter(select_id_and_text(docs), labels)
    doc_statistics = candidate_docs.mapInArrow(
        compute_statistics, "doc_id long, statistics array<double>"
    ).distinct()
    return materialize_as_table(
        doc_statistics.join(labels, "doc_id").select("statistics", "label")
    )
