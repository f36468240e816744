"""NumPy implementation of a hashed maximum-entropy model with a class-factored softmax.

The model predicts one of ``width ** 2`` *outputs* in two steps: first one of `width` classes, then
one of that class's `width` members. In each step, every context feature is hashed to a row of a
shared weight table, and those rows are added to the unigram log probabilities. Zero weights
therefore give the unigram model, and the cost per token is independent of the vocabulary size.
See Mikolov et al., "Strategies for training large scale neural network language models" (2011).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Odd multiplier for Fibonacci hashing of 64-bit keys: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BATCH_TOKENS = 4096
# Pseudo-count added to each row's update count in the step size. Keeps rare features' weights small.
PRIOR_VISITS = 16
# Approximate curvature per update. Damps the step for rows that occur many times in one batch.
CURVATURE = 0.25
# Logits are clipped to this magnitude so that exp() stays within the float32 range.
MAX_LOGIT = 60.0


class ContextFeature(NamedTuple):
    """A feature over the tokens at the given distances before the target token.

    ``(1, 2)`` is an n-gram context and ``(2,)`` is a skip-gram. A `coarse` feature uses the
    tokens' output IDs instead of their hashes, so it also generalizes to rare words.
    """

    distances: tuple[int, ...]
    coarse: bool = False


class TokenBatch(NamedTuple):
    """Concatenated tokens of several texts: hashes, output IDs and positions within each text."""

    hashes: np.ndarray
    outputs: np.ndarray
    places: np.ndarray


@dataclass
class MaxEntModel:
    """Model state: the weight table, per-row update counts and the outputs' unigram masses."""

    features: Sequence[ContextFeature]
    masses: np.ndarray
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def unigram(
        cls, features: Sequence[ContextFeature], masses: np.ndarray, hash_bits: int
    ) -> MaxEntModel:
        """Create an untrained model. `masses` has one row per class and one column per member."""
        weights = np.zeros((2**hash_bits, len(masses)), np.float32)
        return cls(features, masses, weights, np.zeros(len(weights)))

    def copy(self) -> MaxEntModel:
        """Return a copy that can be trained without modifying this model."""
        weights = np.array(self.weights, np.float32)
        visits = np.array(self.visits, np.float64)
        # Unpickled arrays have their own dtype instances, which make `np.add.at` much slower.
        return MaxEntModel(
            self.features,
            self.masses,
            weights.view(np.float32),
            visits.view(np.float64),
        )

    def log10_probabilities(self, tokens: TokenBatch) -> np.ndarray:
        """Return the log10 probability of each token's output given its context."""
        log_probs = np.zeros(len(tokens.outputs))
        for batch, rows, priors, targets in self._steps(tokens):
            odds = self._odds(rows, priors)
            target_odds = odds[np.arange(len(targets)), targets].astype(np.float64)
            log_probs[batch] += np.log10(target_odds / np.einsum("ij->i", odds))
        return log_probs

    def train(self, tokens: TokenBatch, learning_rate: float) -> None:
        """Run one epoch of mini-batch gradient descent with an adaptive step size per weight row."""
        width = self.weights.shape[1]
        flat_weights = self.weights.ravel()
        columns = np.tile(np.arange(width), BATCH_TOKENS)
        for _, rows, priors, targets in self._steps(tokens):
            gradient = self._odds(rows, priors)
            gradient /= np.einsum("ij->i", gradient)[:, None]
            gradient[np.arange(len(targets)), targets] -= 1
            for row_ids in rows:
                old_counts = self.visits.take(row_ids)
                np.add.at(self.visits, row_ids, 1.0)
                new_counts = self.visits.take(row_ids)
                damping = np.sqrt(
                    new_counts + PRIOR_VISITS
                ) / learning_rate + CURVATURE * (new_counts - old_counts)
                updates = np.einsum(
                    "ij,i->ij", gradient, (-1 / damping).astype(np.float32)
                )
                np.add.at(
                    flat_weights,
                    (row_ids * width).repeat(width) + columns[: updates.size],
                    updates.ravel(),
                )

    def _odds(self, rows: np.ndarray, priors: np.ndarray) -> np.ndarray:
        logits = self.weights.take(rows[0], axis=0) + priors
        for row_ids in rows[1:]:
            logits += self.weights.take(row_ids, axis=0)
        return np.exp(logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits), out=logits)

    def _steps(self, tokens: TokenBatch) -> Iterator[tuple]:
        """Yield (slice, weight rows, log priors, targets) for each batch's class and member steps."""
        class_masses = self.masses.sum(axis=1)
        class_priors = np.log(class_masses / class_masses.sum()).astype(np.float32)
        member_priors = np.log(self.masses / class_masses[:, None]).astype(np.float32)
        shift = 65 - len(self.weights).bit_length()
        for start in range(0, len(tokens.outputs), BATCH_TOKENS):
            batch = slice(start, min(start + BATCH_TOKENS, len(tokens.outputs)))
            context_hashes = self._histories(tokens, batch)
            classes, members = np.divmod(tokens.outputs[batch], len(self.masses))
            yield batch, (context_hashes >> shift).view(np.int64), class_priors, classes
            rows = (
                context_hashes + classes.astype(np.uint64)
            ) * HASH_MULTIPLIER >> shift
            yield batch, rows.view(np.int64), member_priors.take(
                classes, axis=0
            ), members

    def _histories(self, tokens: TokenBatch, batch: slice) -> np.ndarray:
        """Hash the context of each feature and token, padding with 0 before the start of a text."""
        indices = np.arange(batch.start, batch.stop)
        positions = tokens.places[batch]
        keys = np.empty((len(self.features), len(indices)), np.uint64)
        for feature_id, (key, feature) in enumerate(zip(keys, self.features), 1):
            key[:] = feature_id << 40
            token_ids = tokens.outputs if feature.coarse else tokens.hashes
            for distance in feature.distances:
                context_ids = (
                    token_ids.take(indices - distance, mode="clip").astype(np.uint64)
                    + 1
                )
                key += context_ids * (positions >= distance)
                key *= HASH_MULTIPLIER
                key ^= key >> 32
        return keys
