"""Build the district's daily tower inventory from the worldwide cell register and repair tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstrata.district import BoundingBox, Period
from cellstrata.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_number_strict,
)
from cellstrata.functions.times import date_array_literal
from cellstrata.operators.joins import lookup_join
from cellstrata.operators.ordering import number_rows
from cellstrata.operators.staging import stage
from cellstrata.sources.inputs import resolve_input_path
from cellstrata.warehouse.tables import TOWER_KEY

# Mobile country code (MCC) for Portugal.
HOME_COUNTRY = 268

# Register schema: field names and types, in file order.
REGISTER_FIELD_TYPES = {
    "radio": "string",
    "mcc": "int",
    "net": "int",
    "area": "int",
    "cell": "bigint",
    "unit": "bigint",
    "lon": "double",
    "lat": "double",
    "range_m": "int",
    "samples": "int",
    "changeable": "int",
    "created": "bigint",
    "updated": "bigint",
    "average_signal": "double",
}


def read_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the register as ``line_id`` and ``line_text`` from Parquet or headerless, optionally gzipped CSV."""
    candidate_paths = (
        "cell_register.parquet",
        "cell_register.csv.gz",
        "cell_register.csv",
        "cell_register",
    )
    input_path = resolve_input_path(
        spark, source_dir, "cell_register", *candidate_paths
    )
    if input_path.endswith(".parquet"):
        return spark.read.parquet(input_path)
    lines_df = spark.read.text(input_path).selectExpr(
        "value AS line_text",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
    )
    # Gzip is not splittable, so decompress once and stage the rows in a splittable format.
    return number_rows(
        stage(lines_df).rows, ["file", "block", "position"], "line_id"
    ).select("line_id", "line_text")


def extract_country_cells(register_df: DataFrame, mcc: int = HOME_COUNTRY) -> DataFrame:
    """Parse the register into typed columns and filter it to one country.

    Lines with too many fields are dropped, and unparseable fields become null.
    """
    fields_df = register_df.select("line_id", F.split("line_text", ",").alias("fields"))
    typed_cols = [
        _parse_numeric_field(F.get("fields", index), data_type).alias(name)
        for index, (name, data_type) in enumerate(REGISTER_FIELD_TYPES.items())
    ]
    return (
        fields_df.where(F.size("fields") <= len(REGISTER_FIELD_TYPES))
        .select("line_id", *typed_cols)
        .where(F.col("mcc") == mcc)
    )


def build_daily_inventory(
    cells_df: DataFrame, tickets_df: DataFrame, area: BoundingBox, period: Period
) -> DataFrame:
    """Return one row per cell in the area and ``snapshot_date`` in the period, marked ``DOWN`` while a ticket is open.

    Tickets are first aggregated to one set of dates per cell, so overlapping tickets cannot cause join fan-out.
    """
    snapshot_dates = date_array_literal(period.days)
    down_from = F.col("down_from")
    repaired_on = F.col("repaired_on")
    outage_dates = F.filter(
        snapshot_dates,
        lambda day: (down_from <= day) & (repaired_on.isNull() | (repaired_on > day)),
    )
    outages = tickets_df.select(
        "cell_key", F.explode(outage_dates).alias("day")
    ).groupBy("cell_key")
    outages = stage(
        outages.agg(F.collect_set("day").alias("days_down")),
        days=F.sum(F.size("days_down")),
    )

    area_cells_df = cells_df.where(area.contains(F.col("lat"), F.col("lon")))
    keyed_df = area_cells_df.withColumn(
        "cell_key", F.expr(" || '-' || ".join(TOWER_KEY))
    )
    inventory_df = lookup_join(
        keyed_df, outages.rows, ["cell_key"], outages.totals["days"] or 0, "left"
    )
    status = F.when(
        F.array_contains("days_down", F.col("snapshot_date")), "DOWN"
    ).otherwise("ACTIVE")
    return inventory_df.withColumn("snapshot_date", F.explode(snapshot_dates)).select(
        *cells_df.columns, "snapshot_date", status.alias("status")
    )


def _parse_numeric_field(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return F.nullif(text, F.lit(""))
    return parse_number_strict(
        text, data_type, DECIMAL_PATTERN if data_type == "double" else INTEGER_PATTERN
    )
