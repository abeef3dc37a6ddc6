"""Detect licence notices in documents: a classifier predicts the family, and template matching confirms it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstrata.llm.batches import to_list_array, map_sub_batches
from cellstrata.llm.hashing import hash_ngrams, hash_tokens
from cellstrata.llm.license_model import LicenseModel, fit_model
from cellstrata.llm.license_texts import (
    NO_LICENSE,
    UNKNOWN_LICENSE,
    generate_labelled_paragraphs,
    templates,
)

_FINDING_SCHEMA = "struct<paragraph: int, family: string, predicted: string, probability: double, template_share: double>"
# Line length bounds for hard-wrapped text. Shorter lines contain at most a comment marker.
_BLANK_BYTES, _WRAPPED_BYTES = 3, 120


@dataclass(frozen=True)
class ConfirmationThresholds:
    """Thresholds for confirming a predicted licence family.

    The prediction must reach ``min_probability``, and the paragraph must contain at least ``min_template_share``
    of the word bigrams in one of the family's templates.
    """

    min_probability: float = 0.5
    min_template_share: float = 0.6
    templates: Mapping[str, Sequence[str]] = field(default_factory=templates)


class _LicensePrediction(NamedTuple):
    family: str
    predicted: str
    probability: float
    template_share: float


def train_model(labelled_df: DataFrame, max_examples: int = 50_000) -> LicenseModel:
    """Fit a model on at most ``max_examples`` rows of ``family`` and ``text``, sampled deterministically by hash."""
    non_null_df = labelled_df.select("family", "text").dropna()
    return fit_model(
        non_null_df.orderBy(F.xxhash64("family", "text")).limit(max_examples).collect()
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel | None = None,
    thresholds: ConfirmationThresholds = ConfirmationThresholds(),
    separator: str = "\n",
) -> DataFrame:
    """Replace ``text`` with ``findings``, one for each paragraph that is more likely than not a licence notice.

    A finding has the zero-based ``paragraph`` index, the ``predicted`` class with its ``probability``, the best
    ``template_share``, and the ``family``: the prediction if confirmed, otherwise ``unknown``. Consecutive short
    lines are also classified together, so a notice wrapped over several lines produces one finding. The default
    model is trained on :func:`generate_labelled_paragraphs`.

    Null and empty texts have no findings. Rows are processed independently, without a shuffle. Other columns are
    preserved, except for any existing ``findings`` column.
    """
    model = model or fit_model(generate_labelled_paragraphs())
    template_bigrams = {
        family: _hash_bigrams(pa.array(texts, pa.string()))
        for family, texts in thresholds.templates.items()
    }
    no_license_index = model.classes.index(NO_LICENSE)

    def build_prediction(
        probabilities: np.ndarray, bigrams: set[int]
    ) -> _LicensePrediction:
        best_index = max(
            (index for index in range(len(probabilities)) if index != no_license_index),
            key=probabilities.item,
        )
        predicted = model.classes[best_index]
        probability = probabilities.item(best_index)
        template_share = max(
            (
                len(bigrams & template) / len(template)
                for template in template_bigrams.get(predicted, ())
                if template
            ),
            default=0.0,
        )
        is_confirmed = (
            probability >= thresholds.min_probability
            and template_share >= thresholds.min_template_share
        )
        return _LicensePrediction(
            predicted if is_confirmed else UNKNOWN_LICENSE,
            predicted,
            probability,
            template_share,
        )

    def detect_notices(paragraphs: pa.Array) -> dict[int, _LicensePrediction]:
        probabilities = model.probabilities(paragraphs)
        notice_indices = np.flatnonzero(probabilities[no_license_index] < 0.5)
        indexed_bigrams = zip(
            notice_indices.tolist(),
            _hash_bigrams(paragraphs.take(notice_indices)),
            strict=True,
        )
        return {
            index: build_prediction(probabilities[:, index], bigrams)
            for index, bigrams in indexed_bigrams
            if bigrams
        }

    def scan_batch(texts: pa.Array) -> list:
        split_texts = pc.split_pattern(
            texts.cast(pa.binary()).fill_null(b""), separator
        )
        paragraphs = split_texts.flatten()
        doc_indices = pc.list_parent_indices(split_texts).to_numpy()
        predictions = detect_notices(paragraphs)
        starts, ends, passages = _find_wrapped_passages(paragraphs, doc_indices)
        for passage_index, prediction in detect_notices(passages).items():
            _merge_passage_prediction(
                predictions,
                range(starts[passage_index], ends[passage_index]),
                prediction,
            )
        findings: list[list[tuple]] = [[] for _ in range(len(texts))]
        doc_offsets = split_texts.offsets.to_pylist()
        for index, prediction in sorted(predictions.items()):
            findings[doc_indices[index]].append(
                (index - doc_offsets[doc_indices[index]], *prediction)
            )
        return [findings]

    return map_sub_batches(
        docs, ["text"], scan_batch, f"findings array<{_FINDING_SCHEMA}>"
    )


def _find_wrapped_passages(
    lines: pa.Array, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the start, exclusive end and joined text of each run of 2+ short, non-blank lines within a document."""
    byte_lengths = pc.binary_length(lines).to_numpy()
    is_short = (byte_lengths > _BLANK_BYTES) & (byte_lengths <= _WRAPPED_BYTES)
    is_continuation = np.zeros(len(lines) + 1, bool)
    is_continuation[1:-1] = (
        is_short[1:] & is_short[:-1] & (doc_indices[1:] == doc_indices[:-1])
    )
    starts = np.flatnonzero(is_continuation[1:] > is_continuation[:-1])
    ends = np.flatnonzero(is_continuation[1:] < is_continuation[:-1]) + 1
    return (
        starts,
        ends,
        pc.binary_join(
            to_list_array(
                lines.filter(is_continuation[1:] | is_continuation[:-1]), ends - starts
            ),
            b" ",
        ),
    )


def _merge_passage_prediction(
    predictions: dict[int, _LicensePrediction],
    line_indices: range,
    passage_prediction: _LicensePrediction,
) -> None:
    """Replace per-line predictions in place with the confirmed prediction for their whole passage.

    Nothing changes if a confirmed line matches a template at least as well on its own. Lines confirmed as another
    family are kept.
    """
    confirmed = {
        index: predictions[index]
        for index in line_indices
        if index in predictions and predictions[index].family != UNKNOWN_LICENSE
    }
    if passage_prediction.family == UNKNOWN_LICENSE or any(
        prediction.template_share >= passage_prediction.template_share
        for prediction in confirmed.values()
    ):
        return
    if covered_indices := [
        index
        for index in line_indices
        if confirmed.get(index, passage_prediction).family == passage_prediction.family
    ]:
        for index in covered_indices:
            predictions.pop(index, None)
        predictions[covered_indices[0]] = passage_prediction


def _hash_bigrams(texts: pa.Array) -> list[set[int]]:
    hashes, text_indices = hash_ngrams(hash_tokens(texts), 2, keep_short=True)
    ends = text_indices.searchsorted(np.arange(len(texts)), side="right")
    return [set(text_hashes.tolist()) for text_hashes in np.split(hashes, ends)[:-1]]
