"""Calibrated logistic regression on sets of terms, for a sample that fits in memory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np

from atlasmill.llm.arrays import RaggedArray, run_start_mask

_FOLDS = 3
_MAX_TERMS = 256
# G-test threshold for feature selection; exceeded by chance about once in 2,000 terms.
_MIN_G_STATISTIC = 12.0
_PENALTY, _BIAS_PENALTY = 0.5, 0.01
_NEWTON_STEPS, _CONVERGED = 25, 0.01
_ROW_BATCH_SIZE = 512


@dataclass(frozen=True)
class Examples:
    """Labelled examples with one term array per row, which subsets share without copying."""

    terms: Sequence[np.ndarray]
    labels: np.ndarray

    def take(self, indices: np.ndarray) -> Examples:
        return Examples([self.terms[i] for i in indices], self.labels[indices])

    def followed_by(self, other: Examples) -> Examples:
        labels = np.concatenate([self.labels, other.labels])
        return Examples([*self.terms, *other.terms], labels)

    def features(self, terms: np.ndarray) -> np.ndarray:
        """Build a boolean document-term matrix for ``terms``, which must be sorted ascending."""
        matrix = np.zeros((len(self.labels), len(terms)), bool)
        for start in range(0, len(matrix), _ROW_BATCH_SIZE):
            batch = self.terms[start : start + _ROW_BATCH_SIZE]
            rows = RaggedArray.from_lengths(
                _concat_rows(batch), [len(row) for row in batch]
            )
            matrix[start:][_find_term_occurrences(terms, rows)] = True
        return matrix


@dataclass(frozen=True)
class Classifier:
    """Linear model over sorted ``terms``: log odds are ``bias`` plus the matching ``weights``."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def log_odds(self, rows: RaggedArray) -> np.ndarray:
        row_indices, term_indices = _find_term_occurrences(self.terms, rows)
        return self.bias + np.bincount(
            row_indices, self.weights[term_indices], minlength=len(rows)
        )


def fit_calibrated(
    labelled: Examples, pseudo_labelled: Examples, pseudo_label_weight: float
) -> tuple[Classifier, np.ndarray]:
    """Return a calibrated classifier and the out-of-fold log odds of each labelled row.

    Each fold is predicted by a model trained on the other folds and the ``pseudo_labelled`` rows.
    Platt scaling of those predictions, on true labels only, then calibrates the averaged model.
    """
    folds = np.arange(len(labelled.labels)) % _FOLDS
    models = []
    oof_log_odds = np.zeros(len(folds))
    for fold in range(_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        val_indices = np.flatnonzero(folds == fold)
        sample_weight = np.repeat(
            [1.0, pseudo_label_weight],
            [len(train_indices), len(pseudo_labelled.labels)],
        )
        models.append(
            model := _fit(
                labelled.take(train_indices).followed_by(pseudo_labelled), sample_weight
            )
        )
        oof_log_odds[val_indices] = (
            labelled.take(val_indices).features(model.terms) @ model.weights
            + model.bias
        )
    slope, intercept = fit_logistic_regression(oof_log_odds[:, None], labelled.labels)
    terms, term_indices = np.unique(
        np.concatenate([m.terms for m in models]), return_inverse=True
    )
    weights = np.bincount(term_indices, np.concatenate([m.weights for m in models]))
    bias = sum(m.bias for m in models)
    calibrated = Classifier(
        terms, weights * slope / _FOLDS, bias * slope / _FOLDS + intercept
    )
    return calibrated, oof_log_odds * slope + intercept


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weight: np.ndarray | float = 1.0
) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method. Return feature weights, then the bias."""
    design = np.ones((len(features), features.shape[1] + 1), np.float32)
    design[:, :-1] = features
    penalty = np.append(np.full(features.shape[1], _PENALTY), _BIAS_PENALTY)

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = design @ weights.astype(np.float32)
        log_loss = np.logaddexp(
            0, np.where(labels, -log_odds, log_odds), dtype=np.float64
        )
        return np.sum(sample_weight * log_loss) + penalty @ weights**2 / 2

    weights = np.zeros(len(penalty))
    for _ in range(_NEWTON_STEPS):
        probs = probability(design @ weights.astype(np.float32))
        gradient = (sample_weight * (probs - labels)).astype(
            np.float32
        ) @ design + penalty * weights
        scaled = (
            design
            * np.sqrt(sample_weight * probs * (1 - probs), dtype=np.float32)[:, None]
        )
        step = np.linalg.solve(scaled.T @ scaled + np.diag(penalty), gradient)
        current_loss = compute_loss(weights)
        while (
            np.abs(step).max() >= _CONVERGED
            and compute_loss(weights - step) > current_loss
        ):
            step /= 2
        weights -= step
        if np.abs(step).max() < _CONVERGED:
            break
    return weights


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _fit(examples: Examples, sample_weight: np.ndarray) -> Classifier:
    terms = _select_terms(examples, sample_weight)
    weights = fit_logistic_regression(
        examples.features(terms), examples.labels, sample_weight
    )
    return Classifier(terms, weights[:-1], weights[-1])


def _find_term_occurrences(
    terms: np.ndarray, rows: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and term indices of every occurrence of ``terms`` (sorted ascending)."""
    # Prefilter with a lookup table on the low 16 bits to discard most values before searching.
    is_candidate = np.zeros(2**16, bool)
    is_candidate[terms.astype(np.uint16)] = True
    indices = np.flatnonzero(is_candidate[rows.values.astype(np.uint16)])
    indices = indices[np.isin(rows.values[indices], terms)]
    return np.searchsorted(rows.offsets, indices, "right") - 1, np.searchsorted(
        terms, rows.values[indices]
    )


def _select_terms(examples: Examples, sample_weight: np.ndarray) -> np.ndarray:
    """Select the terms most associated with the label by the G-test, sorted ascending."""
    rows = examples.terms
    positive_weight = sample_weight * examples.labels
    terms = _repeated_terms(rows)
    totals, positives = (
        _term_totals(terms, rows, weights)
        for weights in (sample_weight, positive_weight)
    )
    split_log_likelihood = _log_likelihood(positives, totals)
    split_log_likelihood += _log_likelihood(
        positive_weight.sum() - positives, sample_weight.sum() - totals
    )
    g_statistic = 2 * (
        split_log_likelihood
        - _log_likelihood(positive_weight.sum(), sample_weight.sum())
    )
    top_indices = np.argsort(-g_statistic, kind="stable")[:_MAX_TERMS]
    return np.sort(terms[top_indices[g_statistic[top_indices] >= _MIN_G_STATISTIC]])


def _repeated_terms(rows: Iterable[np.ndarray]) -> np.ndarray:
    """Return the terms that occur more than once, sorted ascending."""
    sorted_terms = _concat_rows(rows)
    sorted_terms.sort()
    is_first = run_start_mask(sorted_terms)
    return sorted_terms[1:][is_first[:-1] & ~is_first[1:]]


def _concat_rows(rows: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int32), *rows])


def _term_totals(
    terms: np.ndarray, rows: Sequence[np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Sum the weights of the rows containing each term. Assumes only a few distinct weights."""
    totals = np.zeros(len(terms))
    for weight in np.unique(weights[weights > 0]):
        values = _concat_rows(compress(rows, weights == weight))
        values.sort()
        totals += weight * (
            values.searchsorted(terms, "right") - values.searchsorted(terms)
        )
    return totals


def _log_likelihood(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the Bernoulli log-likelihood of the labels at their observed positive rate."""
    pos_term, neg_term, total_term = (
        n * np.log(np.maximum(n, 1e-12))
        for n in (positives, totals - positives, totals)
    )
    return pos_term + neg_term - total_term
