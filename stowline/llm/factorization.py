"""A second-order factorization machine for binary features (Rendle, 2010)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BATCH_ROWS = 128
_LEARNING_RATE = 0.05
_DROPOUT_STEP_FRACTION = 0.9
_MIN_KEEP_RATE = 0.25
_INIT_SCALE = 0.02


class FactorizationMachine(NamedTuple):
    """Model parameters: a bias, plus a linear weight and a latent vector for each feature.

    The interaction between two features is the dot product of their latent vectors.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a binary feature matrix."""
        linear_weights = self.weights - 0.5 * np.square(self.factors).sum(axis=1)
        logits = (
            self.bias
            + features @ linear_weights
            + 0.5 * np.square(features @ self.factors).sum(axis=1)
        )
        return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_factorization_machine(
    features: np.ndarray,
    labels: np.ndarray,
    rank: int,
    num_steps: int,
    penalty: float,
    seed: int,
) -> FactorizationMachine:
    """Minimise the logistic loss with Adam on random mini-batches of boolean ``features``.

    ``penalty`` is the regularization strength relative to the summed loss, applied as L1 to the
    weights and group lasso to the latent vectors. It shrinks uninformative features to zero, so
    long texts don't accumulate noise. Most steps use feature dropout, so rare signals are learned
    even when common ones would suffice. The final steps disable dropout to calibrate the scores.
    """
    rng = np.random.default_rng(seed)
    num_rows, num_features = features.shape
    positive_rate = (labels.sum() + 1) / (num_rows + 2)
    model = FactorizationMachine(
        np.full(1, np.log(positive_rate / (1 - positive_rate)), np.float32),
        np.zeros(num_features, np.float32),
        rng.normal(0, _INIT_SCALE, (num_features, rank)).astype(np.float32),
    )
    if not features.size:
        return model
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(num_rows, size=_BATCH_ROWS)
        batch_features = features[batch_indices].astype(np.float32)
        if step < _DROPOUT_STEP_FRACTION * num_steps:
            keep_rate = rng.uniform(_MIN_KEEP_RATE, 1, (_BATCH_ROWS, 1))
            batch_features *= rng.random(batch_features.shape, np.float32) < keep_rate
        grads = _compute_gradient(
            model, batch_features, labels[batch_indices], penalty / num_rows
        )
        learning_rate = _LEARNING_RATE * (1 - step / (num_steps + 1))
        for param, grad, m, v in zip(model, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (np.square(grad) - v)
            param -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return model


def _compute_gradient(
    model: FactorizationMachine,
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> FactorizationMachine:
    errors = (model.probabilities(features) - labels) / len(labels)
    weight_grad = errors @ features
    interaction_grad = features.T @ (errors[:, None] * (features @ model.factors))
    norm_grad = model.factors / (
        np.linalg.norm(model.factors, axis=1, keepdims=True) + 1e-3
    )
    return FactorizationMachine(
        errors.sum(keepdims=True),
        weight_grad + penalty * np.sign(model.weights),
        interaction_grad - weight_grad[:, None] * model.factors + penalty * norm_grad,
    )
