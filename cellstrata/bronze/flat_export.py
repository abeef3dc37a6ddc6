"""Lightweight cleaning that exports raw lines directly to flat CSV, for consumers without a warehouse.

Nothing is quarantined. Unparseable log values become null, and a single unparseable call test value
causes the whole call test export to be skipped.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstrata.errors import UnusableDataError
from cellstrata.functions.numbers import SCIENTIFIC_PATTERN, parse_number_strict
from cellstrata.functions.text import null_if_missing
from cellstrata.operators.staging import create_small_dataframe
from cellstrata.sources.csv_folders import write_csv
from cellstrata.sources.datasets import (
    CALL_TESTS,
    CDR_CUSTOMERS,
    NETWORK_LOGS,
    TOWERS,
    Dataset,
)

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = "rows_in bigint, rows_out bigint, converted_cells bigint, unreadable_cells bigint, value_sum double"


@dataclass(frozen=True)
class CleaningConfig:
    """Cleaning options for one dataset.

    ``numeric`` columns are parsed after applying ``replacements``. Rows with a null ``essential`` column are dropped.
    """

    numeric: tuple[str, ...] = ()
    replacements: Mapping[str, str] = field(default_factory=dict)
    essential: tuple[str, ...] = ()
    distinct: bool = False
    strict: bool = False

    def convert(self, column: str) -> Column:
        text = F.col(column)
        for old, new in self.replacements.items():
            text = F.replace(text, F.lit(old), F.lit(new))
        return parse_number_strict(text, "double", SCIENTIFIC_PATTERN)


CLEANING_CONFIGS = {
    TOWERS.name: CleaningConfig(),
    CDR_CUSTOMERS.name: CleaningConfig(distinct=True),
    NETWORK_LOGS.name: CleaningConfig(
        numeric=(
            "rsrp",
            "rsrq",
            "sinr",
            "downlink_mbps",
            "uplink_mbps",
            "velocity_kmh",
        ),
        replacements={" dBm": "", " dB": "", " Mbps": "", " km/h": ""},
        essential=("latitude", "longitude"),
    ),
    CALL_TESTS.name: CleaningConfig(
        numeric=(
            "speed_m_s",
            "distance_from_site_m",
            "call_test_duration_s",
            "call_test_setup_time_s",
            "mos",
        ),
        replacements={",": "."},
        strict=True,
    ),
}


def export_flat(lines: DataFrame, dataset: Dataset, export_dir: str) -> DataFrame:
    """Write and validate a dataset's CSV export, unless strict parsing fails, and return a one-row report."""
    config = CLEANING_CONFIGS[dataset.name]
    normalized = lines.select(
        *(
            null_if_missing(name).alias(name)
            for name in dataset.columns
            if name in lines.columns
        )
    )
    filtered = (
        normalized.dropna(subset=config.essential) if config.essential else normalized
    )
    converted_count, unparseable_count, value_sum = _compute_conversion_totals(
        filtered, config
    )

    rows_out = 0
    if config.strict and unparseable_count:
        logger.error(
            "%s is not exported: %d cells are unreadable",
            dataset.name,
            unparseable_count,
        )
    else:
        converted = filtered.withColumns(
            {name: config.convert(name) for name in config.numeric}
        )
        exported = write_csv(
            converted.distinct() if config.distinct else converted,
            f"{export_dir}/{dataset.name}",
        )
        rows_out = _validate_export(exported, dataset, converted_count)
    return create_small_dataframe(
        lines.sparkSession,
        [(lines.count(), rows_out, converted_count, unparseable_count, value_sum)],
        _REPORT_SCHEMA,
    )


def _compute_conversion_totals(
    df: DataFrame, config: CleaningConfig
) -> tuple[int, int, float | None]:
    if not config.numeric:
        return 0, 0, None
    raw_values = df.select(F.explode(F.array(*config.numeric)).alias("text"))
    parsed_values = raw_values.withColumn("value", config.convert("text"))
    return tuple(
        parsed_values.agg(
            F.count("value"), F.count("text") - F.count("value"), F.sum("value")
        ).first()
    )


def _validate_export(
    exported: DataFrame, dataset: Dataset, converted_count: int
) -> int:
    """Return the row count of the read-back export. Raise if it fails the value count, null or duplicate checks."""
    config = CLEANING_CONFIGS[dataset.name]
    row_count = F.count("*")
    stats = exported.agg(
        row_count.alias("rows"),
        sum((F.count(name) for name in config.numeric), F.lit(0)).alias("numbers"),
        sum((row_count - F.count(name) for name in config.essential), F.lit(0)).alias(
            "gaps"
        ),
        (
            row_count - F.count_distinct(F.struct("*")) if config.distinct else F.lit(0)
        ).alias("repeats"),
    ).first()
    if stats.numbers != converted_count or stats.gaps or stats.repeats:
        raise UnusableDataError(
            f"The export of {dataset.name} should hold {converted_count} numbers but reads as {stats}"
        )
    return stats.rows
