"""Multinomial logistic regression on sparse word n-grams that classifies paragraphs by licence family.

There are two classes besides the families: ``none`` for ordinary text and ``unknown`` for an unrecognised licence
notice. Probabilities are calibrated by fitting a temperature and a logit offset for ``unknown`` on held-out
examples.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellstrata.llm.hashing import hash_ngrams, hash_tokens
from cellstrata.llm.license_texts import NO_LICENSE, UNKNOWN_LICENSE

_NGRAM_SIZES = (1, 2, 3)
_HOLDOUT_INTERVAL = 5
_MIN_EXAMPLES_PER_NGRAM = 4
_STEPS, _LEARNING_RATE, _PENALTY = 100, 0.5, 1e-4
_TEMPERATURES = np.geomspace(0.5, 4, 13)
_UNKNOWN_OFFSETS = np.linspace(-2, 2, 9)


class LicenseModel(NamedTuple):
    """A fitted classifier. ``weights`` has one row per class and one column per n-gram hash in ``vocabulary``."""

    classes: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return class probabilities with shape ``(num_classes, num_paragraphs)``."""
        return _softmax(self.logits(paragraphs))

    def logits(self, paragraphs: pa.Array) -> np.ndarray:
        paragraph_indices, feature_indices = _encode_ngram_presence(
            paragraphs, self.vocabulary
        )
        return (
            _sparse_product(
                self.weights, feature_indices, paragraph_indices, len(paragraphs)
            )
            + self.bias
        )


def fit_model(examples: Sequence[tuple[str, str]]) -> LicenseModel:
    """Train on ``(label, paragraph)`` pairs, holding out every fifth example for calibration."""
    if len(examples) < _HOLDOUT_INTERVAL:
        raise ValueError(
            f"Training needs at least {_HOLDOUT_INTERVAL} labelled paragraphs"
        )
    classes = list(
        dict.fromkeys(
            [NO_LICENSE, UNKNOWN_LICENSE, *sorted({family for family, _ in examples})]
        )
    )
    one_hot_labels = np.array(
        [[family == class_name for family, _ in examples] for class_name in classes]
    )
    paragraphs = pa.array([text for _, text in examples], pa.string())
    is_holdout = np.arange(len(examples)) % _HOLDOUT_INTERVAL == 0
    vocabulary = _find_frequent_ngrams(paragraphs.filter(~is_holdout))
    weights, bias = _fit_adagrad(
        *_encode_ngram_presence(paragraphs.filter(~is_holdout), vocabulary),
        one_hot_labels[:, ~is_holdout],
        len(vocabulary),
    )

    logits = LicenseModel(classes, vocabulary, weights, bias).logits(
        paragraphs.filter(is_holdout)
    )
    is_unknown = (np.array(classes) == UNKNOWN_LICENSE)[:, None]

    def compute_log_loss(params: tuple[float, float]) -> float:
        return -np.log(
            _softmax(logits / params[0] + params[1] * is_unknown)[
                one_hot_labels[:, is_holdout]
            ]
            + 1e-12
        ).sum()

    temperature, offset = min(
        product(_TEMPERATURES, _UNKNOWN_OFFSETS), key=compute_log_loss
    )
    return LicenseModel(
        classes,
        vocabulary,
        weights / temperature,
        bias / temperature + offset * is_unknown,
    )


def _fit_adagrad(
    paragraph_indices: np.ndarray,
    feature_indices: np.ndarray,
    one_hot_labels: np.ndarray,
    num_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise L2-regularised cross-entropy with AdaGrad. The bias is fitted as an extra constant feature."""
    num_examples = one_hot_labels.shape[1]
    paragraph_indices = np.append(paragraph_indices, np.arange(num_examples))
    feature_indices = np.append(feature_indices, np.full(num_examples, num_features))
    weights = np.zeros((len(one_hot_labels), num_features + 1))
    squared_gradient_sum = np.full((len(one_hot_labels), num_features + 1), 1e-4)
    for _ in range(_STEPS):
        errors = (
            _softmax(
                _sparse_product(
                    weights, feature_indices, paragraph_indices, num_examples
                )
            )
            - one_hot_labels
        )
        gradient = (
            _sparse_product(
                errors, paragraph_indices, feature_indices, num_features + 1
            )
            / num_examples
            + _PENALTY * weights
        )
        squared_gradient_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return weights[:, :num_features], weights[:, num_features:]


def _extract_ngrams(paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = hash_tokens(paragraphs)
    hashes, paragraph_indices = zip(
        *(hash_ngrams(tokens, size) for size in _NGRAM_SIZES), strict=True
    )
    return np.concatenate(hashes), np.concatenate(paragraph_indices)


def _find_frequent_ngrams(paragraphs: pa.Array) -> np.ndarray:
    unique_ngrams = np.unique(_extract_ngrams(paragraphs)[0])
    return unique_ngrams[
        np.bincount(_encode_ngram_presence(paragraphs, unique_ngrams)[1])
        >= _MIN_EXAMPLES_PER_NGRAM
    ]


def _encode_ngram_presence(
    paragraphs: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph and feature indices of the distinct vocabulary n-grams in each paragraph."""
    hashes, paragraph_indices = _extract_ngrams(paragraphs)
    feature_indices = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    packed_pairs = np.unique(
        (paragraph_indices << 32 | feature_indices)[feature_indices >= 0]
    )
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _sparse_product(
    dense: np.ndarray,
    row_indices: np.ndarray,
    column_indices: np.ndarray,
    num_columns: int,
) -> np.ndarray:
    """Multiply ``dense`` by a sparse matrix with ``num_columns`` columns and ones at the given coordinates."""
    return np.array(
        [np.bincount(column_indices, row[row_indices], num_columns) for row in dense]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
