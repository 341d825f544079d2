"""A paragraph classifier for licence families: logistic regression on sparse word n-grams.

Class 0 is *unknown*: ordinary text, licence mentions, and grants of licences that no family covers.
Its probability is calibrated on held-out examples. Each prediction is then scored against the
family's templates, which share no weights with the classifier, and is confirmed only if one matches.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.columnar import lengths_to_offsets, offsets_to_run_ids, run_sums
from tillhouse.llm.license_examples import (
    UNKNOWN,
    build_base_examples,
    generate_augmented_examples,
)
from tillhouse.llm.license_templates import LicenseFamily
from tillhouse.llm.ngrams import Vocabulary
from tillhouse.llm.optimize import minimize

SIMILARITY_THRESHOLD = 0.7

_HOLDOUT_FRACTION = 0.2
_REGULARIZATION_STRENGTH = 0.01


class Prediction(NamedTuple):
    """A predicted licence family for a paragraph, with the similarity to the family's closest template."""

    paragraph: int
    family: LicenseFamily
    probability: float
    similarity: float


class LicenseModel:
    """Classifier trained on the families' templates, augmented with ``background`` paragraphs of ordinary text."""

    def __init__(
        self,
        families: Sequence[LicenseFamily],
        background: Sequence[str],
        seed: int = 0,
    ) -> None:
        self.families = tuple(families)
        base_examples = build_base_examples(families)
        self._vocabulary = Vocabulary([text for text, _ in base_examples])
        self._templates, self._telling = self._weigh_templates()

        # The background is unlabelled, so filter out likely notices to avoid training on them as negatives.
        ngram_ids, offsets = self._features(background)
        similarity = np.hstack(
            [
                run_sums(weights[ngram_ids], offsets, np.float32)
                for weights in self._templates
            ]
        ).max(axis=1)
        clean_background = list(
            compress(background, similarity < SIMILARITY_THRESHOLD / 2)
        )

        rng = random.Random(seed)
        augmented = list(generate_augmented_examples(families, clean_background, rng))
        rng.shuffle(augmented)
        holdout_size = int(len(augmented) * _HOLDOUT_FRACTION)
        self._weights, self._bias = self._fit(
            [*base_examples, *augmented[holdout_size:]]
        )
        self._calibrate(augmented[:holdout_size])

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return each paragraph's class probabilities: unknown first, then one per family."""
        return _softmax(self._scores(*self._vocabulary.features(paragraphs)))

    def predict(self, paragraphs: pa.Array) -> Iterator[Prediction]:
        """Yield the top family for each paragraph with P(unknown) < 0.5, then any further confirmed families."""
        ngram_ids, offsets = self._vocabulary.features(paragraphs)
        # Skip paragraphs with no known n-grams: they score like the empty paragraph, which is unknown.
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        probs = _softmax(
            self._scores(ngram_ids, np.append(offsets[nonempty_rows], len(ngram_ids)))
        )
        for index in nonempty_rows[probs[:, UNKNOWN] < 0.5]:
            yield from self._families_in(
                int(index), ngram_ids[offsets[index] : offsets[index + 1]]
            )

    def _families_in(
        self, paragraph_index: int, ngram_ids: np.ndarray
    ) -> Iterator[Prediction]:
        """Classify a paragraph repeatedly, removing each confirmed family's distinctive n-grams between passes."""
        for num_confirmed in range(len(self.families)):
            (probs,) = _softmax(self._scores(ngram_ids, np.array([0, len(ngram_ids)])))
            family_index = int(probs[1:].argmax())
            similarity = min(
                float(self._templates[family_index][ngram_ids].sum(axis=0).max()), 1.0
            )
            confirmed = similarity >= SIMILARITY_THRESHOLD
            if probs[UNKNOWN] >= 0.5 or (num_confirmed and not confirmed):
                return
            yield Prediction(
                paragraph_index,
                self.families[family_index],
                probs[family_index + 1],
                similarity,
            )
            if not confirmed:
                return
            ngram_ids = ngram_ids[~self._telling[family_index][ngram_ids]]

    def _features(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        return self._vocabulary.features(pa.array(texts, pa.string()))

    def _scores(self, ngram_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return run_sums(self._weights[ngram_ids], offsets, np.float64) + self._bias

    def _weigh_templates(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return each family's n-gram weights per template and a mask of its distinctive n-grams.

        Distinctive n-grams, which most families lack, name a licence; common ones grant it. The two
        groups get the same total weight.
        """
        incidence = []
        for family in self.families:
            ngram_ids, offsets = self._features(family.templates)
            incidence.append(
                np.zeros((len(self._vocabulary), len(offsets) - 1), np.float32)
            )
            incidence[-1][ngram_ids, offsets_to_run_ids(offsets)] = 1
        family_counts = np.sum(
            [matrix.any(axis=1) for matrix in incidence], axis=0, dtype=np.float32
        )
        is_distinctive = family_counts <= max(len(incidence) / 2, 1)
        inverse_freq = 1 / np.maximum(family_counts, 1)
        group_weights = [
            (inverse_freq * mask)[:, None] for mask in (is_distinctive, ~is_distinctive)
        ]
        weights = [
            _normalize_columns(
                sum(_normalize_columns(matrix * w) for w in group_weights)
            )
            for matrix in incidence
        ]
        return weights, [is_distinctive & matrix.any(axis=1) for matrix in incidence]

    def _fit(
        self, examples: Sequence[tuple[str, int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        texts, labels = zip(*examples, strict=True)
        ngram_ids, offsets = self._features(texts)
        num_classes = len(self.families) + 1
        targets = np.eye(num_classes)[list(labels)]
        texts_by_ngram = offsets_to_run_ids(offsets)[
            np.argsort(ngram_ids, kind="stable")
        ]
        ngram_offsets = lengths_to_offsets(
            np.bincount(ngram_ids, minlength=len(self._vocabulary))
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            bias = params[:num_classes]
            weights = params[num_classes:].reshape(-1, num_classes)
            loss, logit_grad = _cross_entropy(
                run_sums(weights[ngram_ids], offsets, np.float64) + bias, targets
            )
            grad = np.append(
                logit_grad.sum(axis=0),
                run_sums(logit_grad[texts_by_ngram], ngram_offsets, np.float64),
            )
            return (
                loss + _REGULARIZATION_STRENGTH * (params @ params) / 2,
                grad + _REGULARIZATION_STRENGTH * params,
            )

        fitted = minimize(
            objective,
            np.zeros(num_classes * (len(self._vocabulary) + 1)),
            tolerance=1e-3,
        )
        return fitted[num_classes:].reshape(-1, num_classes), fitted[:num_classes]

    def _calibrate(self, examples: Sequence[tuple[str, int]]) -> None:
        """Fit a temperature and an unknown-class bias offset, using Platt's smoothed targets."""
        texts, labels = zip(*examples, strict=True)
        logits = self._scores(*self._features(texts))
        one_hot = np.eye(len(self._bias))
        smoothing = 1 / (np.bincount(labels)[list(labels), None] + 2)
        targets = one_hot[list(labels)] * (1 - smoothing) + smoothing / len(one_hot)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, logit_grad = _cross_entropy(
                params[0] * logits + params[1] * one_hot[UNKNOWN], targets
            )
            return loss, np.array(
                [(logit_grad * logits).sum(), logit_grad[:, UNKNOWN].sum()]
            )

        scale, offset = minimize(objective, np.array([1.0, 0.0]))
        self._weights, self._bias = (
            scale * self._weights,
            scale * self._bias + offset * one_hot[UNKNOWN],
        )


def _normalize_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(matrix.sum(axis=0), 1e-9)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _cross_entropy(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the cross-entropy loss and its gradient with respect to the logits."""
    probs = _softmax(logits)
    return -(targets * np.log(probs + 1e-300)).sum(), probs - targets
