"""Schema evolution for published marts. Adding nullable columns is the only change allowed."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cellstrata.errors import StructureError
from cellstrata.quality.contracts import DataContract, get_published_contract
from cellstrata.warehouse.store import Warehouse


class SchemaCompatibility(NamedTuple):
    """The result of comparing a proposed schema with the published schema."""

    version_bump: str
    compatibility: str
    offered_version: str
    accepted: bool


def compare_schemas(
    published_types: Mapping[str, str], new_schema: StructType, version: str
) -> SchemaCompatibility:
    """Check schema compatibility by column name and type.

    A rename counts as a removal. Adding a non-nullable column is breaking because existing rows have no value for it.
    """
    major, minor, _ = map(int, version.split("."))
    new_types = {field.name: field.dataType.simpleString() for field in new_schema}
    added_fields = [field for field in new_schema if field.name not in published_types]
    if any(
        new_types.get(name) != dtype for name, dtype in published_types.items()
    ) or not all(f.nullable for f in added_fields):
        return SchemaCompatibility(
            "major", "breaking", f"{major + 1}.0.0", accepted=False
        )
    if added_fields:
        return SchemaCompatibility(
            "minor", "backward", f"{major}.{minor + 1}.0", accepted=True
        )
    return SchemaCompatibility("none", "identical", version, accepted=True)


def append_if_compatible(
    warehouse: Warehouse, contract: DataContract, df: DataFrame
) -> SchemaCompatibility:
    """Append rows to a published mart if their schema is compatible, and write nothing otherwise."""
    published_contract = get_published_contract(warehouse, contract)
    mart = published_contract.mart
    compatibility = compare_schemas(mart.types, df.schema, published_contract.version)
    if not compatibility.accepted:
        return compatibility
    if compatibility.offered_version != published_contract.version:
        # Publish the new schema first: it can read existing rows, whereas the old schema would hide the new columns.
        added_columns = {
            name: dtype for name, dtype in df.dtypes if name not in mart.types
        }
        if mart.partition in map(str.lower, added_columns):
            raise StructureError(
                f"{mart} uses the name {mart.partition} for its folders"
            )
        warehouse.add_columns(mart, added_columns, compatibility.offered_version)
    warehouse.append(mart, df)
    return compatibility
