"""Linear-chain conditional random fields with two labels, over many sequences at once.

A position's evidence for label 1 is one number, the emission; neighbouring
labels interact through four transition weights. The forward and backward
recursions only need the odds of the two labels, which makes them one short
formula per position. They run over all sequences side by side, longest first,
so each step handles every sequence that still goes on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

# Emissions beyond this are as good as certain; the limit keeps odds finite.
MOST = 25.0


def _side_by_side(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """For each step, the flat positions of the sequences that reach it, longest first."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    going = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
    for step, number in enumerate(going):
        yield starts[:number] + step


@dataclass
class Chain:
    """Odds of label 1 from the left and from the right, and what follows from them."""

    weight: np.ndarray  # exp of the transition weights, [from, to]
    factor: np.ndarray  # exp of the emissions
    left: np.ndarray
    right: np.ndarray

    def marginals(self) -> np.ndarray:
        """Probability of label 1 at each position."""
        odds = self.left * self.right
        return odds / (1 + odds)

    def transitions(self, lengths: np.ndarray) -> np.ndarray:
        """Expected number of each pair of neighbouring labels."""
        goes_on = np.ones(len(self.left), dtype=bool)
        goes_on[(np.cumsum(lengths) - 1)[lengths > 0]] = False
        here = np.flatnonzero(goes_on)
        after = self.factor[here + 1] * self.right[here + 1]
        pairs = np.stack([
            np.broadcast_to(self.weight[0, 0], here.shape), self.weight[0, 1] * after,
            self.weight[1, 0] * self.left[here], self.weight[1, 1] * self.left[here] * after,
        ])
        return (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)


def run_chain(emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> Chain:
    """Forward and backward recursions; sequences lie one after another in ``emissions``."""
    weight = np.exp(transitions)
    factor = np.exp(np.clip(emissions, -MOST, MOST))
    left, right = factor.copy(), np.ones_like(factor)
    steps = list(_side_by_side(lengths))
    for before, here in zip(steps, steps[1:]):
        odds = left[before[:len(here)]]
        left[here] *= (weight[0, 1] + weight[1, 1] * odds) / (weight[0, 0] + weight[1, 0] * odds)
    for here, after in zip(steps[-2::-1], steps[:0:-1]):
        odds = factor[after] * right[after]
        right[here[:len(after)]] = (weight[1, 0] + weight[1, 1] * odds) / (weight[0, 0] + weight[0, 1] * odds)
    return Chain(weight, factor, left, right)


def fit_chain(
    emit: Callable[[np.ndarray], np.ndarray],
    gather: Callable[[np.ndarray], np.ndarray],
    size: int,
    labels: np.ndarray,
    lengths: np.ndarray,
    rounds: int = 60,
    rate: float = 0.3,
    penalty: float = 1e-5,
) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and transition weights of greatest penalised likelihood.

    ``emit`` turns feature weights into emissions; ``gather`` sums what each
    position contributes to the features it has. Adam steps over all sequences.
    """
    goes_on = np.ones(len(labels), dtype=bool)
    goes_on[(np.cumsum(lengths) - 1)[lengths > 0]] = False
    here = np.flatnonzero(goes_on)
    seen = np.bincount(2 * labels[here] + labels[here + 1], minlength=4).reshape(2, 2)
    weights = np.zeros(size + 4)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for turn in range(1, rounds + 1):
        chain = run_chain(emit(weights[:size]), lengths, weights[size:].reshape(2, 2))
        slope = np.concatenate([gather(labels - chain.marginals()), (seen - chain.transitions(lengths)).ravel()])
        slope = slope / max(1, len(labels)) - penalty * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights += rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return weights[:size], weights[size:].reshape(2, 2)


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    rows = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(rows.shape[1])
    ridge = penalty * np.eye(rows.shape[1])
    ridge[-1, -1] = 1e-3
    for _ in range(30):
        chance = logistic(features, weights)
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + ridge
        weights = weights + np.linalg.solve(curve, rows.T @ (labels - chance) - ridge @ weights)
    return weights


def logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -MOST, MOST)))
