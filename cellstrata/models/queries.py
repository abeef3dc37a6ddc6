"""Named queries that each train a model on a source directory and save it to a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellstrata.gold import churn_risk
from cellstrata.gold.coverage import TOWER_COLUMNS
from cellstrata.models import handover
from cellstrata.models.churn import score_churn
from cellstrata.models.voice_quality import estimate_mos
from cellstrata.operators.staging import create_scratch_folder
from cellstrata.silver.load import read_silver, read_silver_datasets
from cellstrata.silver.rules import LOG_RULES, CALL_TEST_RULES, TOWER_RULES


def churn_prediction_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the churn model on 80% of customers and score all customers."""
    customers_df, logs_df, call_tests_df = read_silver_datasets(
        spark, source_dir, churn_risk.INPUTS
    ).values()
    return score_churn(
        churn_risk.build_customer_days(customers_df, logs_df, call_tests_df),
        customers_df,
        _create_model_dir(spark),
    ).rows


def mos_prediction_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the voice quality model on the other test call readings and predict MOS for every call."""
    return estimate_mos(
        read_silver(spark, source_dir, CALL_TEST_RULES), _create_model_dir(spark)
    ).rows


def handover_prediction_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the handover model on recent radio readings and score every log."""
    log_columns = [
        "silver_row_id",
        "timestamp_log",
        "phone_number",
        "latitude",
        "longitude",
        *handover.READING_COLUMNS,
    ]
    logs_df, towers_df = read_silver_datasets(
        spark, source_dir, {LOG_RULES: log_columns, TOWER_RULES: TOWER_COLUMNS}
    ).values()
    return handover.score_handovers(logs_df, towers_df, _create_model_dir(spark)).rows


def _create_model_dir(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'models')}/model"
