"""String expressions for missing-value detection, trimming and ASCII case-insensitive matching."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null placeholders written by export tools and spreadsheets. Matched exactly, without trimming.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace. Spark's ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(string.whitespace))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_filled(name: str, extra_markers: Iterable[str] = ()) -> Column:
    """Return true if the value is neither null nor a missing-value marker. Never returns null."""
    markers = ", ".join(f"'{marker}'" for marker in (*MISSING_MARKERS, *extra_markers))
    return F.expr(f"coalesce(`{name}` NOT IN ({markers}), false)")


def null_if_missing(name: str) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return F.when(is_filled(name), F.col(name))


def is_one_of(text: Column | str, values: Iterable[str]) -> Column:
    """Return true if the text is in ``values``, ignoring ASCII case and surrounding whitespace. Never returns null."""
    return F.coalesce(
        F.regexp_like(
            text, F.lit(rf"(?i)^\s*+(?:{_build_alternation_pattern(values)})\s*\z")
        ),
        F.lit(False),
    )


def contains_any(text: Column | str, substrings: Iterable[str]) -> Column:
    """Return true if the text contains any of the substrings, ignoring ASCII case."""
    return F.regexp_like(text, F.lit(f"(?i){_build_alternation_pattern(substrings)}"))


def _build_alternation_pattern(values: Iterable[str]) -> str:
    return "|".join(map(re.escape, values))
