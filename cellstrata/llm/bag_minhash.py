"""Vectorised BagMinHash signatures for the shingle multisets of a batch of texts.

Every shingle has one Poisson process per unit of weight, and each of its points is assigned to a random
signature component. A component keeps the minimum point over the weight units present in the text,
so two texts match in that component with a probability of exactly their weighted Jaccard similarity (Ertl,
"BagMinHash: minwise hashing algorithm for weighted sets", 2018).

Weight units are not enumerated individually. One process represents a whole weight range, and is bisected
only while its point is small enough to affect the signature. The root ranges are (0, 1], (1, 2], (2, 4]
and so on, which makes the common weight of 1 the cheapest.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from cellstrata.llm.hashing import (
    GOLDEN_GAMMA,
    segmented_arange,
    mix64,
    hash_ngrams,
    hash_tokens,
)


class ShingleBags(NamedTuple):
    """Distinct shingles grouped by text, with their counts and each text's total count."""

    shingles: np.ndarray
    owners: np.ndarray
    weights: np.ndarray
    totals: np.ndarray


class _PoissonProcesses(NamedTuple):
    """Poisson processes over the weight ranges ``(low, low + width]``, each with its next ``point``."""

    owner: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    width: np.ndarray
    state: np.ndarray
    point: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(mask)
        return self._make(field.take(indices) for field in self)


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Build each text's multiset of hashed word shingles.

    A text with fewer than ``shingle_size`` words is one shingle. So is a text with no words, which is hashed verbatim.
    """
    shingles, text_indices = hash_ngrams(
        hash_tokens(texts), shingle_size, keep_short=True
    )
    totals = np.bincount(text_indices, minlength=len(texts))
    if len(empty_indices := np.flatnonzero(totals == 0)):
        raw_hashes = [
            xxhash.xxh3_64_intdigest(text or b"")
            for text in texts.take(empty_indices).cast(pa.binary()).to_pylist()
        ]
        positions = text_indices.searchsorted(empty_indices)
        shingles = np.insert(shingles, positions, np.array(raw_hashes, np.uint64))
        text_indices = np.insert(text_indices, positions, empty_indices)
        totals[empty_indices] = 1
    for start, end in pairwise([0, *np.cumsum(totals).tolist()]):
        shingles[start:end].sort()
    run_starts = np.flatnonzero(
        np.concatenate(
            [
                [True],
                (shingles[1:] != shingles[:-1])
                | (text_indices[1:] != text_indices[:-1]),
            ]
        )
    )
    return ShingleBags(
        shingles[run_starts],
        text_indices[run_starts],
        np.diff(run_starts, append=len(shingles)),
        totals,
    )


def hash_occurrences(bags: ShingleBags) -> np.ndarray:
    """Hash each occurrence of a shingle separately, so that set intersection matches multiset intersection."""
    return (
        bags.shingles.repeat(bags.weights)
        + segmented_arange(bags.weights).astype(np.uint64) * GOLDEN_GAMMA
    )


def weighted_jaccard(left: ShingleBags, right: ShingleBags) -> np.ndarray:
    """Return each text pair's weighted Jaccard similarity: the sum of minimum counts over the sum of maximum counts."""
    hashes_by_side = (
        np.split(hash_occurrences(bags), np.cumsum(bags.totals)[:-1])
        for bags in (left, right)
    )
    intersection_sizes = np.array(
        [
            len(np.intersect1d(*pair, assume_unique=True))
            for pair in zip(*hashes_by_side, strict=True)
        ]
    )
    return intersection_sizes / (left.totals + right.totals - intersection_sizes)


def compute_signatures(bags: ShingleBags, signature_size: int) -> np.ndarray:
    """Return one signature row of ``signature_size`` components per text.

    Points are sampled up to a time horizon by which all components are usually filled. Later points cannot change
    a complete signature, and the few texts with incomplete signatures are retried with a doubled horizon.
    """
    min_points = np.full((len(bags.totals), signature_size), np.inf)
    horizon = signature_size * (math.log(signature_size) + 2.5) / bags.totals
    roots = _roots(bags)
    while len(roots.owner):
        _record_points(_split_into_units(roots, horizon), horizon, min_points)
        roots = roots.where(np.isinf(min_points).any(axis=1)[roots.owner])
        horizon *= 2
    return min_points.view(np.uint64)


def _roots(bags: ShingleBags) -> _PoissonProcesses:
    range_counts = np.frexp(bags.weights - 1)[1] + 1
    level = segmented_arange(range_counts)
    low = (1 << level) >> 1
    width = np.maximum(low, 1)
    state = mix64(
        bags.shingles.repeat(range_counts) + level.astype(np.uint64) * GOLDEN_GAMMA
    )
    return _PoissonProcesses(
        bags.owners.repeat(range_counts),
        bags.weights.repeat(range_counts),
        low,
        width,
        state,
        _sample_exponential(state) / width,
    )


def _split_into_units(
    processes: _PoissonProcesses, horizon: np.ndarray
) -> _PoissonProcesses:
    """Bisect weight ranges down to unit width. A random half inherits the point, and the other samples a later one."""
    unit_processes = []
    while len(processes.owner):
        is_relevant = (processes.low < processes.weight) & (
            processes.point <= horizon[processes.owner]
        )
        unit_processes.append(processes.where(is_relevant & (processes.width == 1)))
        parents = processes.where(is_relevant & (processes.width > 1))
        half_width = parents.width >> 1
        state = mix64(parents.state + GOLDEN_GAMMA)
        sibling_state = mix64(~parents.state)
        is_upper = (state & np.uint64(1)).astype(bool)
        children = parents._replace(
            low=parents.low + half_width * is_upper,
            width=half_width,
            state=mix64(state),
        )
        siblings = parents._replace(
            low=parents.low + half_width * ~is_upper,
            width=half_width,
            state=sibling_state,
        )
        processes = _concat_processes(
            [
                children,
                siblings._replace(
                    point=parents.point
                    + _sample_exponential(sibling_state) / half_width
                ),
            ]
        )
    return _concat_processes(unit_processes)


def _record_points(
    unit_processes: _PoissonProcesses, horizon: np.ndarray, min_points: np.ndarray
) -> None:
    signature_size = min_points.shape[1]
    row_offset, limit, state, point = (
        unit_processes.owner * signature_size,
        horizon[unit_processes.owner],
        unit_processes.state,
        unit_processes.point,
    )
    while len(row_offset):
        state = mix64(state + GOLDEN_GAMMA)
        # The low 20 bits select this point's component; the remaining bits determine the next inter-arrival time.
        np.minimum.at(
            min_points.reshape(-1),
            row_offset + ((state.view(np.int64) & 0xFFFFF) * signature_size >> 20),
            point,
        )
        point = point + _sample_exponential(state)
        active_indices = np.flatnonzero(point <= limit)
        row_offset, limit, state, point = (
            field.take(active_indices) for field in (row_offset, limit, state, point)
        )


def _sample_exponential(state: np.ndarray) -> np.ndarray:
    """Sample from an exponential distribution with mean 1, using the upper 44 bits of ``state``."""
    return -np.log(((state >> np.uint64(20)).view(np.int64) + 0.5) * 2.0**-44)


def _concat_processes(parts: list[_PoissonProcesses]) -> _PoissonProcesses:
    return _PoissonProcesses(*map(np.concatenate, zip(*parts, strict=True)))
