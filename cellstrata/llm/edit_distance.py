"""Bounded edit distance as a column expression.

The common prefix and suffix are stripped first. For the remainder, the diagonal band of the edit matrix is
stored as two bit vectors and updated with a few bitwise operations per character (Hyyrö, "A bit-vector algorithm
for computing Levenshtein and Damerau edit distances", 2003). Texts are encoded as UTF-32, which allows
constant-time access to any character.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellstrata.operators.evaluation import evaluate_once

# The band and its addition carry must fit in a signed 64-bit integer.
_MAX_BANDED_EDITS = 30
# Number of consecutive matching code points required to align the two texts at a split point.
_ANCHOR_LENGTH = 12
_MIN_SEGMENT_LENGTH = 32
# After this many consecutive failed splits, it is cheaper to compare the full texts.
_MAX_SPLIT_ATTEMPTS = 4


def banded_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds ``max_edits`` or either text is null."""
    if not 0 <= max_edits <= _MAX_BANDED_EDITS:
        raise ValueError(f"max_edits must lie within 0..{_MAX_BANDED_EDITS}")

    def encode_pair(longer: Column, shorter: Column) -> Column:
        return F.struct(
            F.encode(longer, "UTF-32").alias("longer"),
            F.encode(shorter, "UTF-32").alias("shorter"),
        )

    length_diff = F.length(left) - F.length(right)
    pair = F.when(length_diff >= 0, encode_pair(left, right)).otherwise(
        encode_pair(right, left)
    )
    return F.when(
        F.abs(length_diff) <= max_edits,
        evaluate_once(
            evaluate_once(pair, _strip_common_affixes),
            lambda trimmed_pair: _scan_diagonal(trimmed_pair, max_edits),
        ),
    )


def is_within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether the Levenshtein distance is at most ``max_edits``, which may exceed the 64-bit band limit.

    Spark's ``levenshtein`` is quadratic in the text length, so the common prefix and suffix are stripped and the
    remainder is first compared in short segments. This resolves most matching pairs; the rest get a full comparison.
    """
    min_length = F.least(F.length(left), F.length(right))

    def prefix_matches(length: Column) -> Column:
        return F.startswith(right, F.left(left, length))

    def suffix_matches(length: Column) -> Column:
        return F.endswith(right, F.substring(left, -length, length))

    def is_within_threshold(*texts: Column) -> Column:
        return (_piecewise_distance(*texts, max_edits) <= max_edits) | (
            _capped_distance(*texts, max_edits) <= max_edits
        )

    def compare_trimmed(prefix_length: Column, suffix_length: Column) -> Column:
        trimmed_texts = (
            F.substring(
                text, prefix_length + 1, F.length(text) - prefix_length - suffix_length
            )
            for text in (left, right)
        )
        return evaluate_once(
            F.array(*trimmed_texts), lambda pair: is_within_threshold(pair[0], pair[1])
        )

    return evaluate_once(
        _binary_search_max(prefix_matches, min_length),
        lambda prefix_length: evaluate_once(
            _binary_search_max(suffix_matches, min_length - prefix_length),
            lambda suffix_length: compare_trimmed(prefix_length, suffix_length),
        ),
    )


def _capped_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Return the edit distance capped at ``max_edits + 1``, replacing the -1 Spark returns above the threshold."""
    return F.when(left == right, 0).otherwise(
        F.pmod(F.call_function("levenshtein", left, right, max_edits), max_edits + 2)
    )


def _piecewise_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Return an upper bound on :func:`_capped_distance` by summing it over segments split at matching anchors."""
    length, zero = F.length(left), F.lit(0)
    stride = F.sqrt(F.octet_length(left)).cast("int") + _MIN_SEGMENT_LENGTH

    def build_state(left_end: Column, right_end: Column, total_edits: Column) -> Column:
        return F.struct(
            left_end.alias("left"), right_end.alias("right"), total_edits.alias("edits")
        )

    def should_continue(state: Column, end: Column) -> Column:
        return (state["edits"] <= max_edits) & (
            end - state["left"] <= stride * _MAX_SPLIT_ATTEMPTS
        )

    def consume_segment(state: Column, left_end: Column, right_end: Column) -> Column:
        spans = ((left, state["left"], left_end), (right, state["right"], right_end))
        segments = F.array(
            *(F.substring(text, start + 1, end - start) for text, start, end in spans)
        )
        segment_edits = evaluate_once(
            segments,
            lambda pair: _capped_distance(pair[0], pair[1], max_edits - state["edits"]),
        )
        return build_state(left_end, right_end, state["edits"] + segment_edits)

    def try_split(state: Column, end: Column) -> Column:
        anchor_position = (
            F.position(
                F.substring(left, end + 1, _ANCHOR_LENGTH), right, state["right"] + 1
            )
            - 1
        )
        next_state = evaluate_once(
            anchor_position,
            lambda pos: F.when(
                (pos >= state["right"]) & (F.abs(pos - end) <= max_edits),
                consume_segment(state, end, pos),
            ),
        )
        return F.coalesce(F.when(should_continue(state, end), next_state), state)

    def finish(state: Column) -> Column:
        was_split = should_continue(state, length) & (state["left"] > 0)
        return F.when(
            was_split, consume_segment(state, length, F.length(right))["edits"]
        ).otherwise(max_edits + 1)

    split_points = F.sequence(zero, F.greatest(length - _ANCHOR_LENGTH, zero), stride)
    return F.aggregate(split_points, build_state(zero, zero, zero), try_split, finish)


def _strip_common_affixes(pair: Column) -> Column:
    """Remove the common prefix and suffix from both texts."""
    longer, shorter = pair["longer"], pair["shorter"]

    def prefix_matches(length: Column) -> Column:
        return _slice_code_points(longer, F.lit(0), length) == _slice_code_points(
            shorter, F.lit(0), length
        )

    def suffix_matches(length: Column) -> Column:
        return _slice_code_points(
            longer, _code_point_length(longer) - length, length
        ) == _slice_code_points(shorter, _code_point_length(shorter) - length, length)

    def trim_pair(prefix_length: Column, suffix_length: Column) -> Column:
        sides = ("longer", "shorter")
        return F.struct(
            *(
                _slice_code_points(
                    pair[side],
                    prefix_length,
                    _code_point_length(pair[side]) - prefix_length - suffix_length,
                ).alias(side)
                for side in sides
            )
        )

    return evaluate_once(
        _binary_search_max(prefix_matches, _code_point_length(shorter)),
        lambda prefix_length: evaluate_once(
            _binary_search_max(
                suffix_matches, _code_point_length(shorter) - prefix_length
            ),
            lambda suffix_length: trim_pair(prefix_length, suffix_length),
        ),
    )


def _binary_search_max(predicate: Callable[[Column], Column], limit: Column) -> Column:
    """Binary search for the largest value up to ``limit`` that satisfies a monotonic predicate."""
    steps = F.array(*(F.lit(1 << power) for power in reversed(range(29))))
    return evaluate_once(
        limit,
        lambda upper_bound: F.aggregate(
            steps,
            F.lit(0),
            lambda acc, step: F.when(
                (acc + step <= upper_bound) & predicate(acc + step), acc + step
            ).otherwise(acc),
        ),
    )


def _scan_diagonal(trimmed_pair: Column, max_edits: int) -> Column:
    """Scan the diagonal ending in the last cell. It never decreases, so updates stop once it exceeds ``max_edits``.

    In the matrix column for character ``j`` of the shorter text, bit ``k`` represents character
    ``j - max_edits + k`` of the longer text. ``rises`` and ``falls`` flag vertical deltas of +1 and -1.
    """
    longer = trimmed_pair["longer"]
    shorter = trimmed_pair["shorter"]
    length_diff = _code_point_length(longer) - _code_point_length(shorter)
    band_mask = (1 << 2 * max_edits + 1) - 1
    final_diagonal = F.call_function(
        "shiftleft", F.lit(1 << max_edits).cast("bigint"), length_diff
    )

    def build_match_mask(column_index: Column, char: Column) -> Column:
        band_rows = (
            (bit, column_index + (bit - max_edits)) for bit in range(2 * max_edits + 1)
        )
        match_bits = (
            F.when(
                (row >= 0) & (_slice_code_points(longer, row, F.lit(1)) == char),
                1 << bit,
            )
            for bit, row in band_rows
        )
        return sum(match_bit.otherwise(0).cast("bigint") for match_bit in match_bits)

    def build_diagonal_zero_mask(state: Column, match_mask: Column) -> Column:
        carry_mask = (
            match_mask.bitwiseAND(state["rises"]) + state["rises"]
        ).bitwiseXOR(state["rises"])
        return (
            carry_mask.bitwiseOR(match_mask)
            .bitwiseOR(state["falls"])
            .bitwiseAND(band_mask)
        )

    def advance_band(state: Column, diagonal_zero: Column) -> Column:
        horizontal_positive = state["falls"].bitwiseOR(
            F.bitwise_not(diagonal_zero.bitwiseOR(state["rises"]))
        )
        shifted_diagonal_zero = F.shiftright(diagonal_zero, 1)
        vertical_positive = diagonal_zero.bitwiseAND(state["rises"]).bitwiseOR(
            F.bitwise_not(shifted_diagonal_zero.bitwiseOR(horizontal_positive))
        )
        edits = state["edits"] + (diagonal_zero.bitwiseAND(final_diagonal) == 0).cast(
            "int"
        )
        return _build_band_state(
            vertical_positive.bitwiseAND(band_mask),
            shifted_diagonal_zero.bitwiseAND(horizontal_positive),
            edits,
        )

    def process_column(state: Column, column_index: Column) -> Column:
        match_mask = evaluate_once(
            _slice_code_points(shorter, column_index, F.lit(1)),
            lambda char: build_match_mask(column_index, char),
        )
        diagonal_zero = evaluate_once(
            match_mask, lambda mask: build_diagonal_zero_mask(state, mask)
        )
        return F.when(state["edits"] > max_edits, state).otherwise(
            evaluate_once(diagonal_zero, lambda mask: advance_band(state, mask))
        )

    column_indices = F.when(
        _code_point_length(shorter) > 0,
        F.sequence(F.lit(0), _code_point_length(shorter) - 1),
    ).otherwise(F.array())
    initial_state = _build_band_state(
        F.lit(band_mask >> max_edits << max_edits), F.lit(0), length_diff
    )
    return F.aggregate(
        column_indices,
        initial_state,
        process_column,
        lambda state: F.when(state["edits"] <= max_edits, state["edits"]),
    )


def _build_band_state(
    vertical_positive: Column, vertical_negative: Column, edits: Column
) -> Column:
    return F.struct(
        vertical_positive.cast("bigint").alias("rises"),
        vertical_negative.cast("bigint").alias("falls"),
        edits.alias("edits"),
    )


def _code_point_length(text: Column) -> Column:
    return F.shiftright(F.length(text), 2)


def _slice_code_points(text: Column, start: Column, length: Column) -> Column:
    return F.substring(text, start * 4 + 1, length * 4)
