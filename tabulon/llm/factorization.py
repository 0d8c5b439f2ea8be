"""Second-order factorization machine for binary classification over sets of hashed terms.

Each term has a linear weight and a low-dimensional latent vector. Every pair of terms in a document contributes
the dot product of their vectors (Rendle, "Factorization Machines", 2010), which captures feature interactions.
"""

import math
from dataclasses import dataclass

import numpy as np

from tabulon.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

_BATCH_SIZE = 32
_LEARNING_RATE = 0.3
_REG_PARAM = 1e-3
_INIT_SCALE = 0.02
# Only the part of a term's between-class log ratio that exceeds this many standard errors adds to its weight.
_SIGNIFICANCE_THRESHOLD = 2.5
_TERM_WEIGHT_SCALE = 40


@dataclass(frozen=True)
class TermSets:
    """Sparse document-term counts in CSR layout: distinct term IDs, their counts and per-document offsets."""

    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, doc_indices: np.ndarray) -> "TermSets":
        """Return the term sets of the given documents."""
        sizes = self.offsets[doc_indices + 1] - self.offsets[doc_indices]
        positions = concat_ranges(self.offsets[doc_indices], sizes)
        return TermSets(
            self.terms[positions], self.counts[positions], sizes_to_offsets(sizes)
        )


def _sum_by_group(group_ids: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    return np.array([np.bincount(group_ids, row, n_groups) for row in rows]).reshape(
        len(rows), n_groups
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_term_frequencies(
    term_sets: TermSets, doc_indices: np.ndarray, n_terms: int
) -> np.ndarray:
    """Sum each term's sublinear frequency, `1 + log(count)`, over the given documents."""
    totals = np.zeros(n_terms)
    for start, end in zip(
        term_sets.offsets[doc_indices], term_sets.offsets[doc_indices + 1], strict=True
    ):
        totals[term_sets.terms[start:end]] += 1 + np.log(term_sets.counts[start:end])
    return totals


def _compute_term_weights(
    term_sets: TermSets, labels: np.ndarray, n_terms: int
) -> np.ndarray:
    """Return a scaling weight per term: 1 by default, higher if the term is significantly associated with class 1.

    Upweighting lets the model learn rare terms from few examples.
    """
    neg_freqs, pos_freqs = (
        _compute_term_frequencies(term_sets, np.flatnonzero(labels == label), n_terms)
        for label in (0, 1)
    )
    pos_fraction = (pos_freqs.sum() + 1) / (pos_freqs.sum() + neg_freqs.sum() + 2)
    neg_freqs = neg_freqs + 2 * (1 - pos_fraction)
    pos_freqs = pos_freqs + 2 * pos_fraction
    log_ratio = np.log(pos_freqs / pos_fraction) - np.log(
        neg_freqs / (1 - pos_fraction)
    )
    excess_log_ratio = np.maximum(
        log_ratio - _SIGNIFICANCE_THRESHOLD * np.sqrt(1 / pos_freqs + 1 / neg_freqs), 0
    )
    return (1 + _TERM_WEIGHT_SCALE * excess_log_ratio).astype(np.float32)


@dataclass
class FactorizationMachine:
    """Binary classifier with pairwise term interactions.

    A term's feature value is its `emphasis` times the square root of its relative frequency in the document.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    emphasis: np.ndarray

    def probabilities(self, term_sets: TermSets) -> np.ndarray:
        """Predict the probability of class 1 for each document."""
        return _sigmoid(self._forward(term_sets)[0])

    def _forward(self, term_sets: TermSets) -> tuple[np.ndarray, ...]:
        """Return the logits, each term's feature value and scaled latent vector, and per-document vector sums."""
        doc_indices = offsets_to_parent_indices(term_sets.offsets)
        n_docs = len(term_sets)
        values = self.emphasis[term_sets.terms] * np.sqrt(
            term_sets.counts
            / np.bincount(doc_indices, term_sets.counts, n_docs)[doc_indices]
        )
        vectors = self.factors.take(term_sets.terms, axis=1) * values
        vector_sums = _sum_by_group(doc_indices, vectors, n_docs)
        # The pairwise interactions add up to 0.5 * (square of the sum - sum of the squares).
        term_scores = self.weights[term_sets.terms] * values - 0.5 * (vectors**2).sum(
            axis=0
        )
        return (
            self.bias
            + np.bincount(doc_indices, term_scores, n_docs)
            + 0.5 * (vector_sums**2).sum(axis=0),
            values,
            vectors,
            vector_sums,
        )

    def _gradients(
        self, term_sets: TermSets, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the log loss gradients for a batch.

        Returns the bias gradient, the IDs of the terms in the batch, and their gradient matrix, which has one row
        for the linear weights followed by one row per latent factor.
        """
        logits, values, vectors, vector_sums = self._forward(term_sets)
        errors = _sigmoid(logits) - labels
        doc_indices = offsets_to_parent_indices(term_sets.offsets)
        active_terms, inverse_indices = np.unique(term_sets.terms, return_inverse=True)
        weight_gradients = errors[doc_indices] * values
        entry_gradients = np.vstack(
            (
                weight_gradients,
                weight_gradients * (vector_sums.take(doc_indices, axis=1) - vectors),
            )
        )
        return (
            errors.sum(),
            active_terms,
            _sum_by_group(inverse_indices, entry_gradients, len(active_terms)),
        )

    @classmethod
    def fit(
        cls,
        term_sets: TermSets,
        labels: np.ndarray,
        n_terms: int,
        rank: int,
        epochs: int,
    ) -> "FactorizationMachine":
        """Fit a model by minimizing log loss with mini-batch AdaGrad. Training is deterministic."""
        rng = np.random.default_rng(0)
        parameters = np.zeros((1 + rank, n_terms), np.float32)
        observed_terms = np.flatnonzero(np.bincount(term_sets.terms))
        parameters[1:, observed_terms] = rng.normal(
            0, _INIT_SCALE, (rank, len(observed_terms))
        )
        prior_log_odds = math.log(
            (labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)
        )
        model = cls(
            prior_log_odds,
            parameters[0],
            parameters[1:],
            _compute_term_weights(term_sets, labels, n_terms),
        )
        squared_grad_sums = np.ones_like(parameters)
        bias_squared_grad_sum = 1.0
        for _ in range(epochs):
            order = rng.permutation(len(term_sets))
            for start in range(0, len(order), _BATCH_SIZE):
                batch_indices = order[start : start + _BATCH_SIZE]
                bias_gradient, active_terms, gradients = model._gradients(
                    term_sets.take(batch_indices), labels[batch_indices]
                )
                gradients += _REG_PARAM * parameters[:, active_terms]
                squared_grad_sums[:, active_terms] += gradients**2
                parameters[:, active_terms] -= (
                    _LEARNING_RATE
                    * gradients
                    / np.sqrt(squared_grad_sums[:, active_terms])
                )
                bias_squared_grad_sum += bias_gradient**2
                model.bias -= (
                    _LEARNING_RATE * bias_gradient / math.sqrt(bias_squared_grad_sum)
                )
        return model
