"""Named queries for the landing and data preparation jobs. Output files are written to scratch folders."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstrata.bronze import campaign, landing
from cellstrata.bronze.flat_export import export_flat
from cellstrata.bronze.inspection import (
    STRUCTURE_REPORT_SCHEMA,
    check_file_structure,
    unpivot_non_empty_cells,
)
from cellstrata.bronze.register import (
    extract_country_cells,
    build_daily_inventory,
    read_register,
)
from cellstrata.district import AREA, BATCH_RUN_AT, CAMPAIGN
from cellstrata.functions.numbers import european_text
from cellstrata.operators.grouping import union_all
from cellstrata.operators.staging import (
    create_scratch_folder,
    create_small_dataframe,
    stage,
)
from cellstrata.session import map_concurrently
from cellstrata.silver.load import run_per_dataset, read_silver, read_silver_datasets
from cellstrata.silver.rules import (
    CUSTOMER_RULES,
    LOG_RULES,
    CALL_TEST_RULES,
    CleaningRules,
)
from cellstrata.sources.archive import filter_archived_files, restore_delivery
from cellstrata.sources.csv_folders import write_csv, write_daily_csv
from cellstrata.sources.datasets import (
    CDR_CUSTOMERS,
    DATASETS,
    NETWORK_LOGS,
    TOWERS,
    Dataset,
)
from cellstrata.sources.inputs import read_lines, read_table
from cellstrata.warehouse.tables import TOWER_KEY

# (latitude, longitude) offset in degrees from the original measurement location to the district.
CAMPAIGN_OFFSET = (21.6336, -92.2071)


def raw_to_bronze_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the four datasets in daily CSV folders and return line and character counts as control totals."""
    bronze_dir = create_scratch_folder(spark, "bronze")

    def land_dataset(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
        return landing.compute_control_totals(
            landing.land(raw_df, rules.dataset, bronze_dir, BATCH_RUN_AT), rules.dataset
        )

    return run_per_dataset(spark, source_dir, land_dataset)


def read_bronze_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpivot the archived CSV files to one row per non-empty value, with its column, file and running line number."""
    archive_df = read_table(spark, source_dir, "csv_drops")

    def unpivot_dataset(dataset: Dataset) -> DataFrame:
        return unpivot_non_empty_cells(restore_delivery(archive_df, dataset)).select(
            F.lit(dataset.name).alias("dataset"), "*"
        )

    return union_all(map_concurrently(spark, unpivot_dataset, DATASETS))


def bronze_structure_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report missing, duplicate and unknown headers for each archived CSV file, and whether it can be loaded."""
    archive_df = read_table(spark, source_dir, "csv_drops")

    def check_dataset_structure(dataset: Dataset) -> DataFrame:
        csv_files_df = filter_archived_files(archive_df, dataset).where(
            F.col("file_path").endswith(".csv")
        )
        if csv_files_df.isEmpty():
            return create_small_dataframe(spark, [], STRUCTURE_REPORT_SCHEMA)
        return check_file_structure(restore_delivery(archive_df, dataset), csv_files_df)

    return union_all(map_concurrently(spark, check_dataset_structure, DATASETS))


def cell_register_country_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the home country's cells from the worldwide register as CSV."""
    return write_csv(
        extract_country_cells(read_register(spark, source_dir)),
        f"{create_scratch_folder(spark, 'export')}/cells",
    )


def tower_daily_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a snapshot of the district's towers for each campaign day, built from the register and repair tickets."""
    cells_df = extract_country_cells(read_register(spark, source_dir))
    inventory_df = stage(
        build_daily_inventory(
            cells_df, read_table(spark, source_dir, "cell_outages"), AREA, CAMPAIGN
        )
    ).rows
    output_dir = f"{create_scratch_folder(spark, 'bronze')}/{TOWERS.name}"
    daily_df = inventory_df.withColumn("day", F.col("snapshot_date"))
    write_daily_csv(
        daily_df.drop("line_id"),
        output_dir,
        TOWERS.separator,
        BATCH_RUN_AT,
        TOWERS.headers,
    )
    return inventory_df.select(
        "line_id", "snapshot_date", "radio", *TOWER_KEY, "lon", "lat", "status"
    )


def replicate_billing_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replicate the latest billing snapshot into the folder for each campaign day."""
    raw_df = read_lines(spark, source_dir, CDR_CUSTOMERS)
    snapshots_df = landing.replicate_snapshot(
        raw_df,
        CDR_CUSTOMERS,
        create_scratch_folder(spark, "bronze"),
        CAMPAIGN,
        BATCH_RUN_AT,
    )
    return snapshots_df.selectExpr(
        "day AS folder_day",
        "bigint(line_id)",
        "phone_number",
        "custserv_calls",
        "churn",
    )


def relocate_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rescale or offset log coordinates into the district, and shift timestamps to the first campaign day."""
    original_cols = ["latitude", "longitude", "timestamp_log"]
    logs_df = read_silver(
        spark, source_dir, LOG_RULES, ["silver_row_id", *original_cols]
    )
    return campaign.relocate(
        logs_df, AREA, CAMPAIGN_OFFSET, datetime.combine(CAMPAIGN.first, time.min)
    ).drop(*original_cols)


def replicate_logs_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replicate the logs at one-day offsets through the end of the campaign."""
    log_cols = ["timestamp_log", "phone_number", "rsrp", "latitude", "longitude"]
    logs_df = read_silver(spark, source_dir, LOG_RULES, ["silver_row_id", *log_cols])
    campaign_end = datetime.combine(CAMPAIGN.last, time(23, 59, 59))
    replicated_df = campaign.repeat(
        logs_df, timedelta(days=1), len(CAMPAIGN.days), campaign_end
    )
    return replicated_df.selectExpr("silver_row_id", "copy AS day_offset", *log_cols)


def storm_window_log_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate the storm's effects on the raw logs: weaker signal in the east and congestion in the west."""
    updated_df = campaign.apply_storm(read_lines(spark, source_dir, NETWORK_LOGS))
    return updated_df.select(
        "line_id",
        "side",
        "rsrp",
        "rsrq",
        "velocity_kmh",
        "downlink_mbps",
        "uplink_mbps",
    )


def affected_customers_update(
    spark: SparkSession, source_dir: str, extra_calls: int = 3
) -> DataFrame:
    """Flag customers who were in the storm zone and increase their support call count."""
    required_cols = {
        CUSTOMER_RULES: ["silver_row_id", "phone_number", "custserv_calls"],
        LOG_RULES: ["timestamp_log", "phone_number", "longitude"],
    }
    silver_dfs = read_silver_datasets(spark, source_dir, required_cols)
    updated_df = campaign.add_support_calls(
        silver_dfs[CUSTOMER_RULES], silver_dfs[LOG_RULES], extra_calls
    )
    return updated_df.select(
        "silver_row_id", "phone_number", "affected", "custserv_calls"
    )


def european_number_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the call test metrics as semicolon-delimited CSV with decimal commas."""
    metric_cols = ["mos", "duration_s", "setup_time_s", "distance_from_site_m"]
    call_tests_df = read_silver(
        spark, source_dir, CALL_TEST_RULES, ["silver_row_id", *metric_cols]
    )
    formatted_df = call_tests_df.withColumns(
        {name: european_text(name) for name in metric_cols}
    )
    return write_csv(
        formatted_df,
        f"{create_scratch_folder(spark, 'export')}/call_tests",
        separator=";",
    )


def flat_silver_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the four datasets as lightly cleaned flat CSV and return counts of rows and converted values."""
    export_dir = create_scratch_folder(spark, "export")
    return run_per_dataset(
        spark,
        source_dir,
        lambda raw_df, rules: export_flat(raw_df, rules.dataset, export_dir),
    )
