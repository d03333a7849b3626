"""Scaled forward and backward recursions of a hidden Markov model (Rabiner, 1989).

Sequences are batched and sorted longest first, so each time step is one small matrix product.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class HiddenMarkov:
    """HMM parameters: ``initial[state]``, ``transitions[state, next state]`` and ``emissions[state, symbol]``."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalised over all state paths."""
        order = np.argsort(-lengths)
        totals = np.zeros(len(lengths))
        for _, _, scale in self._forward(symbols, starts[order], lengths[order]):
            totals[: len(scale)] += np.log10(scale)
        return totals[np.argsort(order)]

    def expected_counts(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the expected initial, transition and emission counts, concatenated into one row per state."""
        order = np.argsort(-lengths)
        steps = list(self._forward(symbols, starts[order], lengths[order]))
        transition_sums = np.zeros_like(self.transitions)
        weighted_beta = np.zeros((len(self.initial), 0))
        for observed, belief, scale in reversed(steps):
            n_continuing = weighted_beta.shape[1]
            transition_sums += belief[:, :n_continuing] @ weighted_beta.T
            beta = self.transitions @ weighted_beta
            belief[:, :n_continuing] *= beta
            weighted_beta = self.emissions.take(observed, axis=1) / scale
            weighted_beta[:, :n_continuing] *= beta
        observed = np.concatenate([observed for observed, _, _ in steps])
        posteriors = np.hstack([belief for _, belief, _ in steps])
        emission_counts = [
            np.bincount(observed, weights, minlength=self.emissions.shape[1])
            for weights in posteriors
        ]
        return np.hstack(
            [
                steps[0][1].sum(axis=1, keepdims=True),
                transition_sums * self.transitions,
                emission_counts,
            ]
        )

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """At each step, yield each active sequence's symbol, P(state | symbols so far) and P(symbol | earlier ones)."""
        predicted = np.repeat(self.initial[:, None], len(lengths), axis=1)
        for t, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            observed = symbols[starts[:n_active] + t].astype(np.intp)
            belief = self.emissions.take(observed, axis=1)
            belief *= predicted[:, :n_active]
            scale = belief.sum(axis=0)
            belief /= scale
            predicted = self.transitions.T @ belief
            yield observed, belief, scale
