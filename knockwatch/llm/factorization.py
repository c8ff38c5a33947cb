"""A sparse second-order factorization machine over binary features (Rendle, 2010)."""

from dataclasses import dataclass
from math import ceil

import numpy as np

_BATCH_EXAMPLES = 256
_LEARNING_RATE = 0.05
_INITIAL_FACTOR_SCALE = 0.05
_FACTOR_PENALTY = 8


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log-odds as a bias plus active features' weights and pairwise factor dot products."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of binary features."""
        squared_norms = (self.factors**2).sum(axis=1)
        all_interactions = ((features @ self.factors) ** 2).sum(axis=1)
        log_odds = (
            self.bias
            + features @ (self.weights - squared_norms / 2)
            + all_interactions / 2
        )
        return (1 + np.tanh(log_odds / 2)) / 2


def fit(
    packed_features: np.ndarray,
    num_features: int,
    labels: np.ndarray,
    rank: int = 8,
    l1_penalty: float = 0.25,
    epochs: int = 8,
    min_steps: int = 400,
) -> FactorizationMachine:
    """Fit a model to bit-packed feature rows using proximal Adam with balanced class weights.

    `l1_penalty` is the L1 regularization strength relative to the summed log loss. Factors are
    penalized more heavily, so interactions capture only what individual features cannot explain.
    """
    rng = np.random.default_rng(0)
    num_batches = ceil(len(labels) / _BATCH_EXAMPLES)
    num_steps = max(min_steps, epochs * num_batches)
    sample_weights = np.where(labels, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))

    # Column 0 holds the weights and the others the factors; the last row holds the bias.
    params = np.zeros((num_features + 1, 1 + rank), np.float32)
    params[:-1, 1:] = rng.normal(0, _INITIAL_FACTOR_SCALE, (num_features, rank))
    penalty = np.zeros_like(params)
    penalty[:-1] = np.array([1, *[_FACTOR_PENALTY] * rank]) * l1_penalty / len(labels)
    gradient, first_moment, second_moment = np.zeros((3, *params.shape), np.float32)

    def build_model() -> FactorizationMachine:
        return FactorizationMachine(
            float(params[-1, 0]), params[:-1, 0], params[:-1, 1:]
        )

    for step in range(num_steps):
        if step % num_batches == 0:
            batches = np.array_split(rng.permutation(len(labels)), num_batches)
        indices = batches[step % num_batches]
        model = build_model()
        features = np.unpackbits(
            packed_features[indices], axis=1, count=num_features
        ).astype(np.float32)
        errors = (
            (model.probability(features) - labels[indices])
            * sample_weights[indices]
            / len(indices)
        )
        gradient_terms = np.column_stack(
            [errors, errors[:, None] * (features @ model.factors)]
        )
        gradient[:-1] = features.T @ gradient_terms.astype(np.float32)
        gradient[:-1, 1:] -= gradient[:-1, :1] * model.factors
        gradient[-1, 0] = errors.sum()

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += (gradient**2 - second_moment) / min(step + 1, 1000)
        step_sizes = (
            _LEARNING_RATE * (1 - step / num_steps) / (np.sqrt(second_moment) + 1e-8)
        )
        params -= step_sizes * first_moment
        params -= np.clip(params, -step_sizes * penalty, step_sizes * penalty)
    return build_model()
