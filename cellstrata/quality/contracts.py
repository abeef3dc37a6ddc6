"""Data contract definitions and validation for the published marts."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstrata.errors import StructureError
from cellstrata.warehouse.store import Warehouse
from cellstrata.warehouse.tables import CHURN_RISK, NETWORK_QUALITY, Table

logger = logging.getLogger(__name__)


class ContractRule(NamedTuple):
    """A row-level SQL condition. As with a CHECK constraint, false is a violation but null is not."""

    name: str
    condition: str
    severity: str = "error"


@dataclass(frozen=True)
class DataContract:
    """The schema, unique key and row-level rules that a mart guarantees to its consumers."""

    mart: Table
    version: str
    key: tuple[str, ...]
    rules: tuple[ContractRule, ...]


def not_null_condition(*columns: str) -> str:
    """Build a SQL condition that requires all the given columns to be non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


NETWORK_QUALITY_CONTRACT = DataContract(
    mart=NETWORK_QUALITY,
    version="1.2.0",
    key=("id_antena_conectada", "data_hora"),
    rules=(
        ContractRule(
            "rsrp_range", "potencia_rsrp BETWEEN -140 AND -44", severity="warning"
        ),
        ContractRule(
            "coordinates_present",
            not_null_condition("torre_latitude", "torre_longitude"),
        ),
        ContractRule(
            "required_columns",
            not_null_condition("gold_row_id", "data_hora", "id_antena_conectada"),
        ),
    ),
)
CHURN_RISK_CONTRACT = DataContract(
    mart=CHURN_RISK,
    version="1.2.0",
    key=("telefone", "data_referencia"),
    rules=(
        ContractRule("mos_range", "qualidade_audio_mos BETWEEN 1 AND 5"),
        ContractRule(
            "required_columns",
            not_null_condition(
                "gold_row_id", "telefone", "data_referencia", "afetado_tempestade"
            ),
        ),
    ),
)
CONTRACTS = (NETWORK_QUALITY_CONTRACT, CHURN_RISK_CONTRACT)


def get_published_contract(
    warehouse: Warehouse, contract: DataContract
) -> DataContract:
    """Return the contract with the mart's current version and schema. Added columns are null in older rows."""
    version = warehouse.schema_version(contract.mart) or contract.version
    return replace(contract, mart=warehouse.as_stored(contract.mart), version=version)


def validate_stored(warehouse: Warehouse, contract: DataContract) -> DataFrame:
    """Run :func:`validate` on the stored mart, after checking that its files match the published schema."""
    contract = get_published_contract(warehouse, contract)
    require_schema(warehouse.stored_types(contract.mart), contract)
    return validate(warehouse.read(contract.mart), contract)


def log_violations(warehouse: Warehouse, contract: DataContract) -> list[str]:
    """Log the results of :func:`validate_stored` and return the failed rules with severity ``error``."""
    results = validate_stored(warehouse, contract).collect()
    for result in results:
        logger.log(
            logging.INFO if result.passed else logging.WARNING, "%s", result.asDict()
        )
    return [
        f"{row.mart} {row.rule_name}"
        for row in results
        if row.severity == "error" and not row.passed
    ]


def require_schema(actual_types: Mapping[str, str], contract: DataContract) -> None:
    """Raise ``StructureError`` listing any contract columns that are missing or mistyped. Extra columns are allowed."""
    if mismatches := [
        f"{name} {dtype}"
        for name, dtype in contract.mart.types.items()
        if actual_types.get(name) != dtype
    ]:
        raise StructureError(
            f"{contract.mart} lacks the promised columns {', '.join(mismatches)}"
        )


def validate(df: DataFrame, contract: DataContract) -> DataFrame:
    """Count violations in a single pass and return one row per rule, including key uniqueness."""
    violation_counts = [
        F.count_if(~F.expr(rule.condition)).alias(rule.name) for rule in contract.rules
    ]
    per_key_df = df.groupBy(*contract.key).agg(
        F.count("*").alias("checked_rows"), *violation_counts
    )
    severities = {
        "unique_key": "error",
        **{rule.name: rule.severity for rule in contract.rules},
    }
    totals_df = per_key_df.withColumn("unique_key", F.col("checked_rows") - 1).agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("checked_rows", *severities)
        )
    )
    result_structs = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.lit(severity).alias("severity"),
            F.col(name).alias("violations"),
        )
        for name, severity in severities.items()
    ]
    return totals_df.select("checked_rows", F.inline(F.array(*result_structs))).select(
        F.lit(contract.mart.name).alias("mart"),
        "rule_name",
        "severity",
        "checked_rows",
        "violations",
        (F.col("violations") == 0).alias("passed"),
    )
