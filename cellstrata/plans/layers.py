"""Set up and reset the layers of a warehouse."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from cellstrata.errors import MissingInputError
from cellstrata.session import map_concurrently
from cellstrata.sources.datasets import DATASETS
from cellstrata.sources.inputs import require_lines
from cellstrata.warehouse.store import Warehouse
from cellstrata.warehouse.tables import (
    BATCH_TABLES,
    EVENT_TABLES,
    GOLD_LAYER,
    SILVER_LAYER,
    SILVER_TABLES,
    Table,
)

logger = logging.getLogger(__name__)


def set_up_warehouse(warehouse: Warehouse, source_dir: str) -> list[Table]:
    """Check that all four inputs have data, create any missing tables, and return the created ones."""
    map_concurrently(
        warehouse.spark,
        lambda dataset: require_lines(warehouse.spark, source_dir, dataset),
        DATASETS,
    )
    created = [
        *set_up_silver(warehouse),
        *set_up_gold(warehouse),
        *_create_tables(warehouse, EVENT_TABLES),
    ]
    require_tables(warehouse, (*BATCH_TABLES, *EVENT_TABLES))
    return created


def set_up_silver(warehouse: Warehouse) -> list[Table]:
    """Create any missing silver and quarantine tables."""
    return _create_tables(warehouse, SILVER_LAYER)


def set_up_gold(warehouse: Warehouse) -> list[Table]:
    """Create any missing marts. Raises ``MissingInputError`` if a silver table does not exist."""
    require_tables(warehouse, SILVER_TABLES)
    return _create_tables(warehouse, GOLD_LAYER)


def require_tables(warehouse: Warehouse, tables: Iterable[Table]) -> None:
    """Raise ``MissingInputError`` listing the tables that do not exist, if there are any."""
    if missing := [str(table) for table in tables if not warehouse.exists(table)]:
        raise MissingInputError(f"The warehouse lacks {', '.join(missing)}")


def reset_gold(warehouse: Warehouse) -> None:
    """Drop both marts. The event tables are not affected."""
    _drop_tables(warehouse, GOLD_LAYER)


def reset_silver(warehouse: Warehouse) -> None:
    """Drop the silver and quarantine tables. The event tables are not affected."""
    _drop_tables(warehouse, SILVER_LAYER)


def empty_event_tables(warehouse: Warehouse) -> None:
    """Truncate the event tables, which also clears the stream's checkpoints."""
    for table in EVENT_TABLES:
        warehouse.truncate(table)


def recreate_event_tables(warehouse: Warehouse) -> None:
    """Drop the event tables, including the stream's checkpoints, and recreate them from their definitions."""
    _drop_tables(warehouse, EVENT_TABLES)
    _create_tables(warehouse, EVENT_TABLES)


def _create_tables(warehouse: Warehouse, tables: Iterable[Table]) -> list[Table]:
    return [table for table in tables if warehouse.create(table)]


def _drop_tables(warehouse: Warehouse, tables: Iterable[Table]) -> None:
    for table in tables:
        warehouse.drop(table)
        for folder in warehouse.superseded(table):
            logger.warning(
                "%s is no longer in use, but stays on disk as an earlier run wrote it",
                folder,
            )
