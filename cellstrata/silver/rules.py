"""Silver cleaning rules for each dataset: column parsers, row filters and valid value ranges."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column

from cellstrata.functions.flags import (
    parse_churn,
    parse_test_result,
    parse_tower_status,
)
from cellstrata.functions.numbers import has_reading, parse_number, parse_speed
from cellstrata.functions.technology import (
    LOG_TECHNOLOGY,
    TEST_TECHNOLOGY,
    TOWER_TECHNOLOGY,
    Vocabulary,
)
from cellstrata.functions.text import is_filled, null_if_missing
from cellstrata.functions.times import has_time, parse_local_time
from cellstrata.sources import datasets
from cellstrata.sources.datasets import Dataset
from cellstrata.warehouse import tables
from cellstrata.warehouse.tables import LINEAGE_COLUMNS, TOWER_KEY, Quarantine, Table


class ColumnParser(NamedTuple):
    """Parser for a raw column. Setting ``claims_value`` enables validation: a value that is present
    but parses to null counts as a parse failure."""

    read: Callable[[str], Column]
    claims_value: Callable[[str], Column] | None = None


TEXT_PARSER = ColumnParser(null_if_missing)
NUMBER_PARSER = ColumnParser(parse_number, has_reading)


@dataclass(frozen=True, eq=False)
class CleaningRules:
    """Rules for transforming a dataset's raw rows into its silver table.

    Attributes:
        order: the sort columns used to assign row numbers.
        one_row_per_key: whether to deduplicate on ``order``, keeping the last row per key.
        special_cells: parser overrides for columns that are neither plain text nor plain numbers.
        technology: the technology label column and the vocabulary that encodes it.
        position: required coordinate columns; rows missing them are dropped.
        time: the required timestamp column; rows missing it are dropped.
        bounds: the physically valid range per column; values outside it are clipped.
        renamed: maps silver column names to raw column names where they differ.
        keep_if_empty: whether to leave the existing table unchanged when a delivery has no valid rows.
    """

    dataset: Dataset
    table: Table
    quarantine: Quarantine
    order: tuple[str, ...]
    one_row_per_key: bool
    special_cells: Mapping[str, ColumnParser]
    technology: tuple[str, Vocabulary] | None = None
    position: tuple[str, ...] = ()
    time: str | None = None
    bounds: Mapping[str, tuple[float | None, float | None]] = field(
        default_factory=dict
    )
    renamed: Mapping[str, str] = field(default_factory=dict)
    keep_if_empty: bool = False

    @property
    def name(self) -> str:
        return self.dataset.name

    @property
    def columns(self) -> list[str]:
        """The silver table's columns, excluding lineage columns."""
        return [
            column for column in self.table.columns if column not in LINEAGE_COLUMNS
        ]

    @property
    def cells(self) -> dict[str, ColumnParser]:
        parsers = {
            column: TEXT_PARSER if column in self.dataset.textual else NUMBER_PARSER
            for column in self.dataset.columns
        }
        if self.technology:
            label_column, vocabulary = self.technology
            parsers[label_column] = ColumnParser(vocabulary.classify)
        return {**parsers, **self.special_cells}

    @property
    def checked(self) -> list[str]:
        """The validated columns that can quarantine a row: numeric columns in order, then text columns."""
        parsers = self.cells
        return [
            column
            for column in (*self.dataset.numeric, *self.dataset.textual)
            if parsers[column].claims_value
        ]

    @property
    def essential(self) -> list[str]:
        """The required columns; rows missing any of them are dropped."""
        return [*self.position, *([self.time] if self.time else [])]

    def source_of(self, column: str) -> str:
        """Return the raw column that a silver column is derived from."""
        if self.technology and column in self.technology[1].flags:
            return self.technology[0]
        return self.renamed.get(column, column)


CUSTOMER_RULES = CleaningRules(
    dataset=datasets.CDR_CUSTOMERS,
    table=tables.CDR_CUSTOMERS,
    quarantine=tables.CDR_QUARANTINE,
    order=("phone_number",),
    one_row_per_key=True,
    special_cells={"churn": ColumnParser(parse_churn, is_filled)},
)

LOG_RULES = CleaningRules(
    dataset=datasets.NETWORK_LOGS,
    table=tables.NETWORK_LOGS,
    quarantine=tables.LOG_QUARANTINE,
    order=("timestamp_log", "phone_number", "line_id"),
    one_row_per_key=False,
    special_cells={
        "timestamp_log": ColumnParser(parse_local_time),
        "velocity_kmh": ColumnParser(parse_speed, has_reading),
    },
    technology=("network_type", LOG_TECHNOLOGY),
    position=("latitude", "longitude"),
    time="timestamp_log",
    bounds={"rsrp": (-140, -60), "rsrq": (-30, 2), "sinr": (-25, 25)},
    keep_if_empty=True,
)

CALL_TEST_RULES = CleaningRules(
    dataset=datasets.CALL_TESTS,
    table=tables.CALL_TESTS,
    quarantine=tables.TEST_QUARANTINE,
    order=("date_of_test", "phone_number"),
    one_row_per_key=True,
    special_cells={
        "date_of_test": ColumnParser(parse_local_time, has_time),
        "call_test_result": ColumnParser(parse_test_result),
    },
    technology=("call_test_technology", TEST_TECHNOLOGY),
    time="date_of_test",
    bounds={
        "signal_dbm": (-140, -30),
        "mos": (1, 5),
        "speed_m_s": (0, None),
        "distance_from_site_m": (0, None),
    },
    renamed={
        "duration_s": "call_test_duration_s",
        "setup_time_s": "call_test_setup_time_s",
        "result": "call_test_result",
    },
    keep_if_empty=True,
)

TOWER_RULES = CleaningRules(
    dataset=datasets.TOWERS,
    table=tables.TOWERS,
    quarantine=tables.TOWER_QUARANTINE,
    order=(*TOWER_KEY, "snapshot_date"),
    one_row_per_key=True,
    special_cells={"status": ColumnParser(parse_tower_status)},
    technology=("radio", TOWER_TECHNOLOGY),
    bounds={
        "lat": (38, 42),
        "lon": (-10, -7),
        "average_signal": (-140, 0),
        "range_m": (0, None),
    },
)

ALL_RULES = (CUSTOMER_RULES, LOG_RULES, CALL_TEST_RULES, TOWER_RULES)
