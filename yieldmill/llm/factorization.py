"""A second-order factorization machine (Rendle, 2010) for sparse binary features, with logistic loss."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from yieldmill.llm.arrays import RaggedArray, iter_batch_bounds

_N_STEPS, _BATCH_ROWS = 400, 512
_MAX_BATCH_CELLS = 1 << 20

# The two lasso penalties shrink the parameters of uninformative features to exactly 0.
_WEIGHT_LASSO = 0.05
_FACTOR_LASSO = 0.1
_FACTOR_RIDGE = 3.0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a weight and a column of latent factors per feature. Factor dot products score interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def forward(self, rows: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's probability and factor sums. All interactions are scored in time linear in row length."""
        linear_terms = self.weights - 0.5 * np.einsum(
            "ij,ij->j", self.factors, self.factors
        )
        row_sums = np.array(
            [
                rows.with_values(values.take(rows.values)).reduce(np.add)
                for values in (linear_terms, *self.factors)
            ]
        )
        logits = self.bias + row_sums[0] + 0.5 * (row_sums[1:] ** 2).sum(axis=0)
        return 0.5 + 0.5 * np.tanh(logits / 2), row_sums[1:]

    def gradients(
        self, rows: RaggedArray, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the gradients of the summed loss with respect to the bias, weights and factors."""
        probabilities, factor_sums = self.forward(rows)
        errors = probabilities - labels
        lengths = rows.lengths
        feature_sums = [
            np.bincount(rows.values, np.repeat(x, lengths), len(self.weights))
            for x in (errors, *(errors * factor_sums))
        ]
        return (
            errors.sum(),
            feature_sums[0],
            np.reshape(feature_sums[1:], self.factors.shape)
            - self.factors * feature_sums[0],
        )


def fit_factorization_machine(
    rows: RaggedArray,
    labels: np.ndarray,
    rank: int,
    n_screened: int,
    n_trusted: int = 0,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit on rows of distinct feature ids, contiguous from 0. The first `n_trusted` features are known to be relevant.

    Thousands of uninformative features and millions of interactions would overwhelm the few predictive ones, so
    regularization is weaker for features with more evidence of a main or interaction effect. The residuals of the
    first fit are screened for pairs that are predictive even though neither feature is on its own. This requires
    frequent features, so all pairs among the `n_screened` most frequent are tested.
    """
    feature_counts, positive_counts = np.zeros(
        (2, rows.values.max(initial=-1) + 1), np.float32
    )
    for start, stop in iter_batch_bounds(rows.lengths, _MAX_BATCH_CELLS):
        batch = rows.slice(start, stop)
        np.add.at(feature_counts, batch.values, np.float32(1))
        np.add.at(
            positive_counts,
            batch.values,
            np.repeat(labels[start:stop].astype(np.float32), batch.lengths),
        )
    base_rate = float(labels.sum() + 1) / (len(labels) + 2)
    scales = 0.05 + np.clip(
        _feature_z_scores(feature_counts, positive_counts, base_rate) / 2 - 1, 0, 2
    )
    scales[:n_trusted] = 2
    model = _fit_adagrad(rows, labels, feature_counts, scales, scales, rank, seed)

    interaction_ids = _select_interaction_features(
        model,
        rows,
        labels,
        np.argsort(-feature_counts, kind="stable")[: n_screened if rank else 0],
    )
    if not len(interaction_ids):
        return model
    factor_scales = scales.copy()
    factor_scales[interaction_ids] = np.maximum(scales[interaction_ids], 1)
    # Refit with a different seed, in case the first fit missed these interactions due to a poor local optimum.
    return _fit_adagrad(
        rows, labels, feature_counts, scales, factor_scales, rank, seed + 1
    )


def _feature_z_scores(
    feature_counts: np.ndarray, positive_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the absolute z-score of each feature's association with the label."""
    class_stats = (positive_counts, base_rate), (
        feature_counts - positive_counts,
        1 - base_rate,
    )
    return np.sqrt(
        np.maximum(
            sum(
                2 * n * np.log(np.maximum(n, 1) / (feature_counts * rate))
                for n, rate in class_stats
            ),
            0,
        )
    )


def _select_interaction_features(
    model: FactorizationMachine,
    rows: RaggedArray,
    labels: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Return the features in pairs significantly correlated with the residuals, correcting for multiple testing."""
    n_candidates = len(candidates)
    feature_to_column = np.full(len(model.weights), n_candidates, np.int32)
    feature_to_column[candidates] = np.arange(n_candidates)
    batch_bounds = list(
        iter_batch_bounds(rows.lengths + n_candidates, _MAX_BATCH_CELLS)
    )

    def to_multi_hot(batch: RaggedArray) -> np.ndarray:
        matrix = np.zeros((len(batch), n_candidates + 1), np.float32)
        matrix[batch.rows, feature_to_column[batch.values]] = 1
        return matrix[:, :n_candidates]

    means = sum(
        to_multi_hot(rows.slice(*bounds)).sum(axis=0) / len(rows)
        for bounds in batch_bounds
    )
    scores, variances = np.zeros((2, n_candidates, n_candidates), np.float32)
    for start, stop in batch_bounds:
        batch = rows.slice(start, stop)
        centered = to_multi_hot(batch) - means
        probabilities = model.forward(batch)[0].astype(np.float32)
        residuals = labels[start:stop].astype(np.float32) - probabilities
        scores += centered.T * residuals @ centered
        variances += (
            centered.T**2
            * np.maximum(residuals**2, probabilities * (1 - probabilities))
            @ centered**2
        )
    np.fill_diagonal(scores, 0)
    return candidates[
        (scores**2 > 4 * np.log(n_candidates + 2) * variances).any(axis=1)
    ]


def _fit_adagrad(
    rows: RaggedArray,
    labels: np.ndarray,
    feature_counts: np.ndarray,
    weight_scales: np.ndarray,
    factor_scales: np.ndarray,
    rank: int,
    seed: int,
) -> FactorizationMachine:
    """Train with mini-batch AdaGrad. Parameters are learned and regularized in units of their scales.

    Each step updates only the features in the batch, weighting each penalty by the fraction of that feature's rows
    that the batch contains.
    """
    rng = np.random.default_rng(seed)
    batch_size = min(_BATCH_ROWS, len(rows))
    bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 2)))
    bias_accum = 1.0
    scratch = np.empty(len(feature_counts), np.int32)
    # Store all of a feature's state in one row, so each step needs only one gather and one scatter.
    state = np.zeros((len(feature_counts), 6 + rank), np.float32)
    for column, values in enumerate(
        (feature_counts, weight_scales, factor_scales, 1, 1, 0)
    ):
        state[:, column] = values
    for column in range(6, 6 + rank):
        state[:, column] = rng.normal(0, 0.05, len(feature_counts))
    # Decay the learning rate over the last quarter of training to limit noise from the final batches.
    for lr_scale in np.minimum(
        np.linspace(4, 0, _N_STEPS if len(rows.values) else 0, endpoint=False), 1
    ).tolist():
        batch_indices = rng.choice(len(rows), batch_size, replace=False)
        batch = rows.take(batch_indices)
        feature_ids, inverse = _unique_with_inverse(batch.values, scratch)
        batch_state = np.ascontiguousarray(state.take(feature_ids, axis=0).T)
        (
            counts,
            weight_scale,
            factor_scale,
            weight_accum,
            factor_accum,
            weights,
        ), factors = (batch_state[:6], batch_state[6:])
        batch_fractions = np.bincount(inverse).astype(np.float32) / counts
        model = FactorizationMachine(
            bias, weights * weight_scale, factors * factor_scale
        )
        bias_grad, weight_grads, factor_grads = model.gradients(
            batch.with_values(inverse), labels[batch_indices]
        )
        weight_grads = np.float32(weight_grads) * weight_scale
        factor_grads = np.float32(factor_grads) * factor_scale

        bias_accum += bias_grad**2
        bias -= 0.5 * lr_scale * bias_grad / np.sqrt(bias_accum)

        weight_accum += weight_grads**2
        step_sizes = 0.5 * lr_scale / np.sqrt(weight_accum)
        updated = weights - step_sizes * weight_grads
        weights[:] = _soft_threshold(
            updated, np.abs(updated), step_sizes * batch_fractions * _WEIGHT_LASSO
        )

        factor_accum += (factor_grads**2).sum(axis=0) / max(rank, 1)
        step_sizes = 0.2 * lr_scale / np.sqrt(factor_accum)
        updated = (factors - step_sizes * factor_grads) / (
            1 + step_sizes * batch_fractions * _FACTOR_RIDGE
        )
        factors[:] = _soft_threshold(
            updated,
            np.sqrt((updated**2).sum(axis=0)),
            step_sizes * batch_fractions * _FACTOR_LASSO,
        )
        state[feature_ids] = batch_state.T
    return FactorizationMachine(
        bias, state[:, 5] * weight_scales, state[:, 6:].T * factor_scales
    )


def _unique_with_inverse(
    values: np.ndarray, scratch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and inverse indices without sorting. `scratch` needs one entry per possible value."""
    scratch[values] = indices = np.arange(len(values), dtype=np.int32)
    representatives = scratch.take(values)
    is_representative = representatives == indices
    return values[is_representative], (np.cumsum(is_representative) - 1).take(
        representatives
    )


def _soft_threshold(
    values: np.ndarray, norms: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    return values * (1 - threshold / np.maximum(norms, threshold))
