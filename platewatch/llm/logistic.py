"""Logistic regression for bounded samples of labelled rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platewatch.llm.batches import lengths_to_offsets, run_boundaries

# A term is selected if its score statistic (approximately chi-square with one degree of freedom) exceeds this.
_ENTRY_THRESHOLD = 7.0
# A selected term is pruned if its absolute weight is below this fraction of the largest.
_MIN_WEIGHT = 0.1
_TERMS_PER_PASS = 200
# Each row adds at most 1 to a term's gradient, so a term in fewer rows than this cannot reach the entry threshold.
_MIN_ROWS = int(_ENTRY_THRESHOLD**0.5) + 1
# Number of rows processed at a time during fitting, to bound memory usage.
_ROWS_PER_BLOCK = 500


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    ridge: float,
    weights: np.ndarray | float = 1.0,
) -> tuple[float, np.ndarray]:
    """Fit an L2-regularized logistic regression using damped Newton steps.

    Returns the intercept and coefficients, which stay finite even for single-class or empty input.
    """
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.array([0.01] + [ridge] * features.shape[1])

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return (
            np.sum(weights * (np.logaddexp(0, logits) - labels * logits))
            + penalty @ candidate**2 / 2
        )

    coefficients = np.zeros(design.shape[1])
    for _ in range(50):
        probs = sigmoid(design @ coefficients)
        gradient = (weights * (probs - labels)) @ design + penalty * coefficients
        weighted_design = design * np.sqrt(weights * probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty), gradient
        )
        if gradient @ step < 1e-6:
            break
        current_loss = loss(coefficients)
        while loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step
    return float(coefficients[0]), coefficients[1:]


@dataclass(frozen=True)
class TermModel:
    """Sparse logistic model: a row's log-odds are the intercept plus the weights of its integer terms.

    Rows are passed as one flattened array, ``flat_terms``, with ``lengths`` giving the number of terms per row.
    """

    intercept: float
    terms: np.ndarray
    weights: np.ndarray

    @staticmethod
    def fit(
        flat_terms: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        ridge: float = 1.0,
    ) -> TermModel:
        """Fit by stepwise selection, adding the terms that best explain the residuals until none is significant.

        Only a few of the millions of terms matter, and this finds them with far fewer labels than a dense fit needs.
        """
        candidates = _CandidateTerms(flat_terms, lengths)
        terms = candidates.terms
        is_eligible = np.ones(len(candidates.terms), bool)
        selected = np.zeros(0, np.int64)
        priors = np.zeros(0)
        features = np.zeros((len(labels), 0), bool)
        while True:
            intercept, weights = _fit_pooled(features, priors, labels, ridge)
            if (
                is_weak := np.abs(weights)
                < _MIN_WEIGHT * np.abs(weights).max(initial=1)
            ).any():
                selected = selected[~is_weak]
                priors = priors[~is_weak]
                features = features[:, ~is_weak]
                intercept, weights = _fit_pooled(features, priors, labels, ridge)
            probs = sigmoid(intercept + features @ weights)
            gradient = candidates.sums(labels - probs)
            variance = candidates.sums(probs * (1 - probs))
            score_stats = gradient**2 / (variance + 1)
            significant = np.flatnonzero((score_stats > _ENTRY_THRESHOLD) & is_eligible)
            if not len(significant):
                order = np.argsort(terms[selected])
                return TermModel(intercept, terms[selected[order]], weights[order])
            added = np.sort(
                significant[
                    np.argsort(-score_stats[significant], kind="stable")[
                        :_TERMS_PER_PASS
                    ]
                ]
            )
            is_eligible[added] = False
            selected = np.append(selected, added)
            features = np.hstack([features, candidates.columns(added)])
            # A term's prior is its one-step Newton estimate, shrunk towards zero when it is barely significant.
            estimates = gradient[added] / (variance[added] + 1)
            priors = np.append(
                priors, estimates * (1 - _ENTRY_THRESHOLD / score_stats[added]) ** 2
            )

    def logits(self, flat_terms: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row."""
        hits = np.flatnonzero(
            pc.is_in(flat_terms, pa.array(self.terms)).to_numpy(zero_copy_only=False)
        )
        rows = np.searchsorted(np.cumsum(lengths), hits, side="right")
        return self.intercept + np.bincount(
            rows,
            self.weights[np.searchsorted(self.terms, flat_terms[hits])],
            len(lengths),
        )

    def rescaled(self, shift: float, factor: float) -> TermModel:
        """Return a model whose log-odds are ``shift + factor * logits``."""
        return TermModel(
            shift + factor * self.intercept, self.terms, factor * self.weights
        )


class _CandidateTerms:
    """Sparse row-term matrix, stored in row blocks, over the ``terms`` frequent enough to become significant."""

    def __init__(self, flat_terms: np.ndarray, lengths: np.ndarray) -> None:
        sorted_terms = np.sort(flat_terms)
        lag = _MIN_ROWS - 1
        sorted_terms = sorted_terms[lag:][sorted_terms[lag:] == sorted_terms[:-lag]]
        self.terms = sorted_terms[run_boundaries(sorted_terms)[:-1]].astype(np.int64)
        self._n_rows = len(lengths)
        self._blocks = []
        offsets = lengths_to_offsets(lengths)
        for start in range(0, len(lengths), _ROWS_PER_BLOCK):
            bounds = offsets[start : start + _ROWS_PER_BLOCK + 1]
            indices = (
                pc.index_in(flat_terms[bounds[0] : bounds[-1]], pa.array(self.terms))
                .fill_null(-1)
                .to_numpy()
            )
            counts = np.diff(lengths_to_offsets(indices >= 0)[bounds - bounds[0]])
            self._blocks.append(
                (start + np.arange(len(counts)), counts, indices[indices >= 0])
            )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each term, sum ``values`` over the rows that contain it."""
        total = np.zeros(len(self.terms))
        for rows, counts, indices in self._blocks:
            total += np.bincount(indices, np.repeat(values[rows], counts), len(total))
        return total

    def columns(self, selected_indices: np.ndarray) -> np.ndarray:
        """Return the row-term indicator matrix for the terms at ``selected_indices``, which must be sorted."""
        indicators = np.zeros((self._n_rows, len(selected_indices)), bool)
        for rows, counts, indices in self._blocks:
            hits = np.isin(indices, selected_indices, kind="table")
            indicators[
                np.repeat(rows, counts)[hits],
                np.searchsorted(selected_indices, indices[hits]),
            ] = True
        return indicators


def _fit_pooled(
    features: np.ndarray, priors: np.ndarray, labels: np.ndarray, ridge: float
) -> tuple[float, np.ndarray]:
    """Fit weights that are shrunk towards a shared multiple of their priors instead of towards zero.

    Otherwise a predictive term that always co-occurs with others in training would get too little weight to classify
    a row on its own.
    """
    intercept, weights = fit_logistic(
        np.column_stack([features, features @ priors]), labels, ridge
    )
    return intercept, weights[:-1] + weights[-1] * priors
