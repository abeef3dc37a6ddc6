"""Detection of e-mail addresses, IP addresses, card numbers and phone numbers using native Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellstrata.operators.evaluation import evaluate_once

LETTER_PATTERN = r"[\p{L}\p{M}]"


@dataclass(frozen=True)
class Detector:
    """A rule that selects the leftmost, non-overlapping matches of ``pattern`` that pass ``is_valid``.

    ``sign`` is a substring that every match must contain, used as a prefilter.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    sign: str = ""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position_from_right: Column) -> Column:
            weighted = F.substring(digits, -position_from_right, 1).cast("int") * (
                2 - position_from_right % 2
            )
            return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.when(F.length(digits).between(16, 19), checksum % 10 == 0).otherwise(
            False
        )

    return evaluate_once(_extract_digits(value), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


# Possessive quantifiers and anchoring to the start of a run keep matching linear and avoid stack overflows
# on long runs. Neither changes what matches.
PII_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        sign="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    Detector("card", r"[0-9](?:[ -]?[0-9]){15,}+", _is_card_number),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, sign="+"),
)


def build_keyword_detector(kind: str, keywords: Sequence[str]) -> Detector:
    """Build a case-insensitive, whole-word detector for custom keywords, such as personal names or diagnoses."""
    if not keywords or not all(keywords):
        raise ValueError("Give at least one name, and no empty one")
    alternatives = "|".join(
        re.escape(keyword) for keyword in sorted(keywords, key=len, reverse=True)
    )
    return Detector(
        kind, f"(?iu)(?<!{LETTER_PATTERN})(?:{alternatives})(?!{LETTER_PATTERN})"
    )


def has_match(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return whether any detector's pattern matches, without validating the match."""
    return reduce(
        or_,
        (
            text.contains(detector.sign) & text.rlike(detector.pattern)
            for detector in detectors
        ),
    )


def find_mentions(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return the valid matches in ``text``. The ``row`` column must uniquely identify each input row.

    Each match has its detector's ``rank`` and ``kind``, its ``value``, and its ``start`` and exclusive ``end``
    offsets in code points.
    """

    def extract_matches(rank: int, detector: Detector) -> Column:
        def build_match(gaps: Column, value: Column, index: Column) -> Column:
            return F.struct(
                F.lit(rank).alias("rank"),
                F.lit(detector.kind).alias("kind"),
                index.alias("index"),
                value.alias("value"),
                detector.is_valid(value).alias("valid"),
                (F.length(gaps[index]) + F.length(value)).alias("advance"),
            )

        values = F.regexp_extract_all("text", F.lit(detector.pattern), 0)
        gaps_expr = F.split("text", detector.pattern)
        return evaluate_once(
            gaps_expr,
            lambda gaps: F.transform(
                values, lambda value, index: build_match(gaps, value, index)
            ),
        )

    matches = texts.select(
        "row",
        F.inline(
            F.concat(
                *(
                    extract_matches(*ranked_detector)
                    for ranked_detector in enumerate(detectors)
                )
            )
        ),
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("row", "rank").orderBy("index")
    )
    valid_matches = matches.withColumn("end", end_offset).where("valid")
    return valid_matches.selectExpr(
        "row", "rank", "kind", "value", "end - length(value) AS start", "end"
    )
