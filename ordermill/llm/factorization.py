"""A factorization machine for binary classification of term sets (Rendle, "Factorization machines", 2010)."""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np

from ordermill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    range_sums,
    concat_ranges,
    sigmoid,
)

# Column pairs are tested in square blocks of this many rows and columns.
BLOCK_SIZE = 1024


@dataclass(frozen=True)
class TrainingParams:
    """Hyperparameters for AdaGrad training, which runs for `steps` batches but at most `epochs` passes.

    `sparsity` is the lasso penalty on weights and `factor_sparsity` the group lasso penalty on factors, both relative
    to the summed loss. They keep the many terms spuriously correlated with a class from adding up in long texts.
    """

    rank: int = 4
    steps: int = 400
    epochs: int = 150
    batch_rows: int = 1024
    learning_rate: float = 1.0
    factor_learning_rate: float = 0.3
    sparsity: float = 0.1
    factor_sparsity: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class TermSets:
    """Sets of term ids, stored as one flat array and delimited by `offsets`."""

    terms: np.ndarray
    offsets: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> "TermSets":
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return TermSets(
            self.terms[concat_ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """A bias, per-term weights, and per-term latent factors whose dot products are the pairwise interaction weights.

    An interaction's weight does not depend on how many other terms a text has.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each set of distinct terms delimited by `offsets`, in linear time."""
        return self._evaluate(terms, offsets)[0]

    def gradients(
        self, terms: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the bias, weights and factors."""
        probabilities, factor_sums = self._evaluate(terms, offsets)
        errors = (probabilities - labels) / len(labels)
        rows = offsets_to_parent_indices(offsets)
        row_grads = (errors, *(errors * sums for sums in factor_sums.T))
        term_grads = np.column_stack(
            [
                np.bincount(terms, values[rows], len(self.weights))
                for values in row_grads
            ]
        )
        return [
            errors.sum().reshape(1, 1),
            term_grads[:, :1],
            term_grads[:, 1:] - term_grads[:, :1] * self.factors,
        ]

    def _evaluate(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        factor_sums = range_sums(self.factors[terms], offsets)
        linear = (
            self.weights[:, 0] - np.einsum("ij,ij->i", self.factors, self.factors) / 2
        )
        return (
            sigmoid(
                self.bias[0]
                + range_sums(linear[terms], offsets)
                + (factor_sums**2).sum(1) / 2
            ),
            factor_sums,
        )


def fit_factorization_machine(
    term_sets: TermSets,
    labels: np.ndarray,
    term_costs: np.ndarray,
    params: TrainingParams = TrainingParams(),
) -> FactorizationMachine:
    """Fit a factorization machine to labelled term sets. With no training rows, every predicted probability is 0.5.

    `term_costs` scales both penalties for each term (Zou, "The adaptive lasso and its oracle properties", 2006). The
    weight and factors of a term with infinite cost stay at 0.
    """
    rng = np.random.default_rng(params.seed)
    row_count = len(labels)
    costs = term_costs[:, None]
    prior_log_odds = np.log((labels.sum() + 1) / (row_count - labels.sum() + 1))
    factors = rng.normal(0, 0.1, (len(costs), params.rank)) * np.isfinite(costs)
    model = FactorizationMachine(
        np.full((1, 1), prior_log_odds), np.zeros((len(costs), 1)), factors
    )
    optimizers = [
        _AdaGrad(model.bias, params.learning_rate, 0, row_count),
        _AdaGrad(
            model.weights, params.learning_rate, params.sparsity * costs, row_count
        ),
        _AdaGrad(
            model.factors,
            params.factor_learning_rate,
            params.factor_sparsity * costs,
            row_count,
        ),
    ]
    batch_count = -(-row_count // params.batch_rows)
    for _ in range(
        min(params.epochs, -(-params.steps // batch_count)) if row_count else 0
    ):
        for rows in np.array_split(rng.permutation(row_count), batch_count):
            batch = term_sets[rows]
            for optimizer, gradient in zip(
                optimizers, model.gradients(batch.terms, batch.offsets, labels[rows])
            ):
                optimizer.step(gradient)
    return model


def find_interacting_columns(
    packed: np.ndarray, residuals: np.ndarray, variances: np.ndarray, min_score: float
) -> np.ndarray:
    """Return a mask of the columns of a bit-packed matrix whose pairwise interactions explain a model's residuals.

    Uses the score test for the interaction weight: the squared gradient of the loss divided by its variance. Columns
    are centred so that a column with a strong main effect does not appear to interact with every frequent column.
    """
    starts = range(0, 8 * packed.shape[1], BLOCK_SIZE)
    mask = np.zeros(8 * packed.shape[1], bool)
    row_blocks = [
        slice(first, first + BLOCK_SIZE) for first in range(0, len(packed), BLOCK_SIZE)
    ]
    residuals, variances = (
        values.astype(np.float32)[:, None] for values in (residuals, variances)
    )

    def unpack_block(rows: slice, start: int) -> np.ndarray:
        return np.unpackbits(
            packed[rows, start // 8 : (start + BLOCK_SIZE) // 8], axis=1
        ).astype(np.float32)

    means = {
        start: sum(unpack_block(rows, start).sum(0) for rows in row_blocks)
        / len(packed)
        for start in starts
    }
    for first, second in combinations_with_replacement(starts, 2):
        grads = grad_variances = 0
        for rows in row_blocks:
            left, right = (
                unpack_block(rows, start) - means[start] for start in (first, second)
            )
            grads += (left * residuals[rows]).T @ right
            grad_variances += (left**2 * variances[rows]).T @ right**2
        left_cols, right_cols = np.nonzero(
            grads**2 > min_score * grad_variances
        ) + np.array([[first], [second]])
        mask[left_cols[left_cols != right_cols]] = mask[
            right_cols[left_cols != right_cols]
        ] = True
    return mask


class _AdaGrad:
    """Proximal AdaGrad that updates a matrix in place, with a per-row step size and a penalty on each row's L2 norm."""

    def __init__(
        self,
        values: np.ndarray,
        learning_rate: float,
        penalty: float | np.ndarray,
        example_count: int,
    ):
        self._values = values
        self._rate = learning_rate
        self._penalty = penalty / max(example_count, 1)
        self._squares = np.full((len(values), 1), max(example_count, 1) ** -2.0)

    def step(self, gradient: np.ndarray) -> None:
        if self._values.size:
            self._squares += np.einsum("ij,ij->i", gradient, gradient)[:, None]
            step_sizes = self._rate / np.sqrt(self._squares)
            self._values -= step_sizes * gradient
            norms = np.sqrt(np.einsum("ij,ij->i", self._values, self._values))[:, None]
            self._values *= np.maximum(
                norms - step_sizes * self._penalty, 0
            ) / np.maximum(norms, 1e-300)
