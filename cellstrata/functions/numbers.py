"""Numeric expressions for parsing dirty strings, clipping, exact means and European formatting."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellstrata.functions.text import is_filled

INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
SCIENTIFIC_PATTERN = DECIMAL_PATTERN + r"(?:[eE][+-]?\d++)?"

# Missing-value markers for numeric columns, in addition to the general ones.
MISSING_READING_MARKERS = ("-", " ")

# A cast would silently trim these, so they are first replaced with a character that makes the cast fail.
_CONTROL_CHARS = "".join(
    chr(code) for code in range(32) if chr(code) not in string.whitespace
)

_MILLION = 1e6
# Doubles represent integers exactly only up to this value, so larger sums of millionths lose precision.
_MAX_EXACT_SUM = 2.0**53


def parse_number(name: str) -> Column:
    """Parse a value such as ``-95 dBm`` or ``1,5``, converting decimal commas and stripping letters and whitespace.

    Returns null if the remaining text is not a finite decimal number.
    """
    stripped = F.translate(
        name,
        "," + _CONTROL_CHARS + string.ascii_letters + string.whitespace,
        "." + "?" * len(_CONTROL_CHARS),
    )
    return _parse_finite_double(stripped)


def parse_speed(name: str) -> Column:
    """Parse like :func:`parse_number`, but strip all non-numeric characters to handle the slash in ``km/h``."""
    stripped = F.translate(F.regexp_replace(name, "[^0-9.,-]+", ""), ",", ".")
    # Stripping alone would turn the missing-value marker 1.#IND into a number.
    return _parse_finite_double(F.when(has_reading(name), stripped))


def has_reading(name: str) -> Column:
    """Return true if a numeric field is populated. A populated value that fails to parse counts as data loss."""
    return is_filled(name, MISSING_READING_MARKERS)


def parse_number_strict(
    text: Column, data_type: str, pattern: str = DECIMAL_PATTERN
) -> Column:
    """Cast the text to ``data_type`` if it matches ``pattern`` after trimming whitespace, otherwise return null."""
    number_text = F.regexp_extract(text, rf"^\s*+({pattern})\s*\z", 1)
    return (
        _parse_finite_double(number_text)
        if data_type == "double"
        else number_text.try_cast(data_type)
    )


def clip(
    value: Column, low: Column | float | None, high: Column | float | None
) -> Column:
    """Clip a value to the given bounds. Preserves nulls, which ``least`` and ``greatest`` would skip."""
    clipped = value if low is None else F.greatest(value, F.lit(low))
    clipped = clipped if high is None else F.least(clipped, F.lit(high))
    return F.when(F.isnotnull(value), clipped)


def decimal_sums(value: Column) -> Column:
    """Aggregate values into a struct holding their ``count`` and the exact sum of their original decimal values.

    The sum has two parts. Whole ``millionths`` are summed as doubles, which is fast and exact up to 2**53, and
    loses precision instead of overflowing beyond that. ``rest`` sums the remainders of the few values with more
    than six decimal places, in units of 1e-16.
    """
    millionths = F.rint(value * _MILLION)
    remainder = value.try_cast("decimal(26, 16)") * 10**6 - millionths.try_cast(
        "decimal(16, 0)"
    )
    scaled_remainder = (remainder.try_cast("decimal(12, 10)") * 10**10).cast("bigint")
    return _build_sums_struct(
        F.count(value),
        F.sum(millionths),
        F.sum(F.when(millionths / _MILLION != value, scaled_remainder)),
    )


def merge_decimal_sums(sums: Column) -> Column:
    """Merge partial :func:`decimal_sums` aggregates from several groups."""
    return _build_sums_struct(
        F.sum(sums["count"]), F.sum(sums["millionths"]), F.sum(sums["rest"])
    )


def rounded_mean(sums: Column) -> Column:
    """Compute the exact mean from :func:`decimal_sums`, rounded once to two decimal places (half away from zero)."""
    total = sums["millionths"].try_cast("decimal(16, 0)") * 10**10 + sums["rest"]
    # Truncating the mean to three decimal places never changes how it rounds to two.
    thousandths = F.call_function(
        "div", total, sums["count"].cast("decimal(19, 0)") * 10**13
    )
    is_exact = F.abs(sums["millionths"]) < _MAX_EXACT_SUM
    return F.round(
        F.when(is_exact, thousandths / 1000).otherwise(_mean_from_sums(sums)), 2
    )


def exact_mean(value: Column) -> Column:
    """Aggregate to the mean of the original decimal values, independent of row order."""
    return _mean_from_sums(decimal_sums(value))


def round_two_decimals(value: Column | str) -> Column:
    """Round a sum of a few amounts to two decimal places (half away from zero) after removing floating-point error."""
    return F.round(F.round(value, 11), 2)


def european_text(name: str) -> Column:
    """Format a number with a decimal comma and one or two decimal places: 60 as ``60,0``, 1.256 as ``1,26``."""
    return F.translate(
        F.call_function("format_number", F.round(name, 2), F.lit("0.0#")), ".", ","
    )


def _build_sums_struct(count: Column, millionths: Column, remainder: Column) -> Column:
    return F.struct(
        count.alias("count"),
        millionths.alias("millionths"),
        F.coalesce(remainder, F.lit(0)).alias("rest"),
    )


def _mean_from_sums(sums: Column) -> Column:
    return F.try_divide(
        sums["millionths"] + sums["rest"] / 1e10, sums["count"] * _MILLION
    )


def _parse_finite_double(text: Column) -> Column:
    value = text.try_cast("double")
    # Infinity times zero is NaN, so a value that overflows a double becomes null.
    return F.nanvl(value + value * 0, F.lit(None))
