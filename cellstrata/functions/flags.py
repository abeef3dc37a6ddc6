"""Parse booleans from the string representations used by the source datasets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellstrata.functions.text import is_filled, is_one_of

# Accepted values. Matching ignores case and surrounding whitespace.
CHURNED_VALUES = ("true", "t", "yes", "1", "1.0")
NOT_CHURNED_VALUES = ("false", "f", "no", "0", "0.0", "nan", "")
TOWER_UP_VALUES = ("live", "active", "true", "1", "yes", "operational", "ok")
TEST_PASSED_VALUES = ("pass", "passed", "ok", "success", "true", "1", "yes")


def parse_churn(name: str) -> Column:
    """Parse the churn flag. Missing values become false and unrecognized values become null."""
    return F.when(is_one_of(name, NOT_CHURNED_VALUES) | ~is_filled(name), False).when(
        is_one_of(name, CHURNED_VALUES), True
    )


def parse_tower_status(name: str) -> Column:
    """Return true if the tower is operational. Missing and unrecognized values become false."""
    return is_one_of(name, TOWER_UP_VALUES)


def parse_test_result(name: str) -> Column:
    """Return true if the call test passed. Missing and unrecognized values become false."""
    return is_one_of(name, TEST_PASSED_VALUES)
