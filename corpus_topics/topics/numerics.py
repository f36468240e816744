"""Executor-side training and inference: matrix operations on one batch of documents.

Both rely on the same E-step, which distributes each occurrence of a term in a document across the
topics, in proportion to the document's smoothed count times the term's probability. These
responsibilities are never materialized: their sums are computed as sparse-dense matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from corpus_topics.batches import list_parent_indices, index_in

PAIRS_PER_SLICE = 500_000

# Sized so that the dense matrix rows gathered for one tile fit in the CPU cache.
_CELLS_PER_TILE = 2048

# A document's variational weights have converged once their mean absolute change is at most this.
CONVERGENCE_TOLERANCE = 1e-3

# Avoids division by zero when a term's probability underflows in every topic.
_EPSILON = 1e-100

# A block of sparse matrix rows padded to equal length: their row indices and two 2-D arrays.
Tile = tuple[np.ndarray, np.ndarray, np.ndarray]


def smoothed_probabilities(term_counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Smooth and normalize a term-topic count matrix into per-topic term distributions."""
    smoothed = term_counts + smoothing
    smoothed /= smoothed.sum(axis=0)
    return smoothed


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to eight digits.

    Evaluates the asymptotic series at x + 6, then applies six recurrence steps, combined in pairs.
    """
    y, u = x + 5.5, x * (x + 5)
    r = 1 / (y * y)
    series = y * (1 + r * (1 / 24 + r * (-37 / 5760 + r * (10313 / 2903040))))
    return series * np.exp((-5 - 2 * x) * (1 / u + 1 / (u + 4) + 1 / (u + 6)))


@dataclass(frozen=True)
class CountMatrix:
    """A sparse document-term count matrix for one batch.

    Attributes:
        n_tokens: The total token count of each document.
        by_document: Tiles of documents, with their term indices and counts.
        by_term: Tiles of terms, with their document indices and the flat indices of the matching
            cells in `by_document`. Only needed for per-term sums.
    """

    n_tokens: np.ndarray
    by_document: list[Tile]
    by_term: list[Tile]

    @classmethod
    def of_bags(
        cls,
        bags: pa.RecordBatch,
        known_terms: pa.Array,
        cells_per_tile: int = _CELLS_PER_TILE,
    ) -> CountMatrix:
        """Build the matrix from bags of words, dropping terms that are not in `known_terms`."""
        term_ids = index_in(bags["terms"].flatten(), known_terms)
        doc_indices = list_parent_indices(bags["terms"])[term_ids >= 0]
        terms = np.pad(term_ids[term_ids >= 0], (0, 1))
        counts = np.pad(bags["term_counts"].flatten().to_numpy()[term_ids >= 0], (0, 1))
        tiles = [
            (rows, terms[entries], counts[entries].astype(np.float64))
            for rows, entries in _iter_padded_tiles(
                np.bincount(doc_indices, minlength=len(bags)), cells_per_tile
            )
        ]
        return cls(np.bincount(doc_indices, counts[:-1], len(bags)), tiles, [])

    def with_term_tiles(self) -> CountMatrix:
        """Return this matrix with `by_term` populated. Requires at least one nonzero count."""
        flat_tiles = [
            (np.repeat(rows, terms.shape[1]), terms.ravel(), counts.ravel())
            for rows, terms, counts in self.by_document
        ]
        doc_indices, terms, counts = map(np.concatenate, zip(*flat_tiles))
        cells = np.flatnonzero(counts)
        cells = np.append(cells[np.argsort(terms[cells], kind="stable")], len(counts))
        cells, doc_indices = cells.astype(np.int32), np.pad(doc_indices, (0, 1)).astype(
            np.int32
        )
        tiles = [
            (rows, doc_indices[cells[entries]], cells[entries])
            for rows, entries in _iter_padded_tiles(np.bincount(terms[cells[:-1]]))
        ]
        return CountMatrix(self.n_tokens, self.by_document, tiles)

    def infer(
        self, probabilities: np.ndarray, smoothing: float, iterations: int
    ) -> np.ndarray:
        """Infer each document's topic counts, starting from zero and holding the topics fixed."""
        result = np.zeros((len(self.n_tokens), probabilities.shape[1]))
        for rows, terms, counts in self.by_document:
            tile_probs = probabilities.take(terms, axis=0)
            topic_counts = result[rows]
            for _ in range(iterations):
                topic_counts, _ = _split(counts, tile_probs, topic_counts + smoothing)
            result[rows] = topic_counts
        return result

    def learn(
        self,
        probabilities: np.ndarray,
        smoothed_counts: np.ndarray,
        term_factors: np.ndarray,
    ) -> tuple[np.ndarray, float]:
        """Run one EM step from the documents' smoothed topic counts.

        Returns the updated topic counts and the batch's log-likelihood before the step. The batch's
        contribution to the new term counts is added to `term_factors` in place; the caller must
        still multiply it by `probabilities`.
        """
        result = np.zeros_like(smoothed_counts)
        ratios = []
        log_likelihood = -np.sum(self.n_tokens * np.log(smoothed_counts.sum(axis=1)))
        for rows, terms, counts in self.by_document:
            tile_probs = probabilities.take(terms, axis=0)
            result[rows], normalizers = _split(
                counts, tile_probs, smoothed_counts[rows]
            )
            log_likelihood += np.sum(counts * np.log(normalizers), dtype=np.float64)
            ratios.append((counts / normalizers).ravel())
        self._add_by_term(ratios, smoothed_counts, term_factors)
        return result, log_likelihood

    def log_likelihood(self, probabilities: np.ndarray, mixtures: np.ndarray) -> float:
        """Return the log-likelihood of the batch's tokens, given each document's topic mixture."""
        result = 0.0
        for rows, terms, counts in self.by_document:
            token_probs = probabilities.take(terms, axis=0) @ mixtures[rows, :, None]
            result += np.sum(counts * np.log(token_probs[:, :, 0]))
        return result

    def variational_weights(
        self, exp_elog_beta: np.ndarray, prior: float
    ) -> np.ndarray:
        """Estimate the parameters of each document's Dirichlet distribution over the topics.

        `exp_elog_beta` is exp(E[ln p]) for each term and topic. Convergence is checked per
        document, so a document's result does not depend on the rest of the batch.
        """
        result = np.full((len(self.n_tokens), exp_elog_beta.shape[1]), float(prior))
        for rows, terms, counts in self.by_document:
            tile_beta = exp_elog_beta.take(terms, axis=0)
            gamma = np.ones_like(result[rows])
            active = np.ones(len(rows), bool)
            while len(rows):
                exp_elog_theta = exp_digamma(gamma)
                prev_gamma = gamma
                ratios = _ratios(counts, tile_beta, exp_elog_theta)
                gamma = exp_elog_theta * _weighted_sums(ratios, tile_beta) + prior
                change = np.abs(gamma - prev_gamma).sum(axis=1)
                converged = active & ~(
                    change > CONVERGENCE_TOLERANCE * exp_elog_beta.shape[1]
                )
                if converged.any():
                    result[rows[converged]] = gamma[converged]
                    active &= ~converged
                    if 4 * active.sum() <= 3 * len(rows):
                        tile = rows, counts, tile_beta, gamma, active
                        rows, counts, tile_beta, gamma, active = [
                            array[active] for array in tile
                        ]
        return result

    def add_term_factors(
        self, exp_elog_beta: np.ndarray, gamma: np.ndarray, term_factors: np.ndarray
    ) -> None:
        """Add the expected term counts to `term_factors` in place.

        `gamma` is the result of `variational_weights`. The caller must still multiply
        `term_factors` by `exp_elog_beta`.
        """
        exp_elog_theta = exp_digamma(gamma)
        ratios = [
            _ratios(
                counts, exp_elog_beta.take(terms, axis=0), exp_elog_theta[rows]
            ).ravel()
            for rows, terms, counts in self.by_document
        ]
        self._add_by_term(ratios, exp_elog_theta, term_factors)

    def _add_by_term(
        self,
        ratios: list[np.ndarray],
        doc_weights: np.ndarray,
        term_factors: np.ndarray,
    ) -> None:
        ratios = np.pad(np.concatenate(ratios), (0, 1))
        for rows, doc_indices, cells in self.by_term:
            tile_weights = doc_weights.take(doc_indices, axis=0)
            term_factors[rows] += _weighted_sums(ratios.take(cells), tile_weights)


def _split(
    counts: np.ndarray, tile_probs: np.ndarray, smoothed_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's updated document-topic counts and each cell's weight summed over topics."""
    normalizers = (tile_probs @ smoothed_counts[:, :, None])[:, :, 0]
    return (
        smoothed_counts * _weighted_sums(counts / normalizers, tile_probs),
        normalizers,
    )


def _ratios(
    counts: np.ndarray, tile_beta: np.ndarray, exp_elog_theta: np.ndarray
) -> np.ndarray:
    return counts / ((tile_beta @ exp_elog_theta[:, :, None])[:, :, 0] + _EPSILON)


def _weighted_sums(weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (weights[:, None, :] @ vectors)[:, 0]


def _iter_padded_tiles(
    lengths: np.ndarray, cells_per_tile: int = _CELLS_PER_TILE
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket rows by length and yield padded tiles as (row indices, entry indices).

    Rows are padded by at most 25%, using the index one past the last entry. This allows sparse
    products to be computed as batched dense products.
    """
    ends = np.cumsum(lengths)
    steps = 1 << np.maximum(np.frexp(lengths)[1] - 3, 0)
    widths = -(-lengths // steps) * steps
    for width in np.unique(widths[widths > 0]):
        bucket_rows = np.flatnonzero(widths == width)
        height = max(1, cells_per_tile // width)
        for start in range(0, len(bucket_rows), height):
            rows = bucket_rows[start : start + height]
            entries = (ends[rows] - lengths[rows])[:, None] + np.arange(width)
            yield rows, np.where(entries < ends[rows, None], entries, ends[-1])
