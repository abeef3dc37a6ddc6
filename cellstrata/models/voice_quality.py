"""Predict the voice quality (MOS) of a test call from its other readings."""

from __future__ import annotations

import logging

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstrata.functions.numbers import clip
from cellstrata.functions.technology import TEST_TECHNOLOGY
from cellstrata.models.training import (
    RIDGE_PENALTY,
    ScoringResult,
    is_held_out,
    train_and_score,
)
from cellstrata.silver.rules import CALL_TEST_RULES

logger = logging.getLogger(__name__)

# Signal values at either bound were clipped, so treat them as missing.
_SIGNAL_EXPR = "nullif(nullif(signal_dbm, {}), {})".format(
    *CALL_TEST_RULES.bounds["signal_dbm"]
)

FEATURES = (
    _SIGNAL_EXPR,
    f"pow({_SIGNAL_EXPR}, 2)",
    "ln(1 + distance_from_site_m)",
    "pow(ln(1 + distance_from_site_m), 2)",
    "ln(setup_time_s)",
    "pow(ln(setup_time_s), 2)",
    "ln(duration_s)",
    "ln(1 + speed_m_s)",
    "result",
    *TEST_TECHNOLOGY.flags,
)


def estimate_mos(call_tests_df: DataFrame, model_dir: str) -> ScoringResult:
    """Predict MOS for every test call, labelled or not, and report held-out RMSE."""
    examples_df = call_tests_df.withColumns(
        {"label": F.col("mos"), "held_out": is_held_out(F.col("silver_row_id"))}
    )
    predictions_df, held_out_df = train_and_score(
        examples_df, FEATURES, LinearRegression(regParam=RIDGE_PENALTY), model_dir
    )
    predicted_mos = clip(F.col("prediction"), *CALL_TEST_RULES.bounds["mos"])
    rmse = (
        RegressionEvaluator().evaluate(
            held_out_df.withColumn("prediction", predicted_mos)
        )
        if held_out_df
        else None
    )
    logger.info(
        "Voice quality model saved in %s; held-out root mean squared error: %s",
        model_dir,
        rmse,
    )
    split = (
        F.when(F.isnull("mos"), "unlabelled")
        .when(F.col("held_out"), "held_out")
        .otherwise("train")
    )
    result_df = predictions_df.select(
        "silver_row_id",
        split.alias("split_name"),
        "mos",
        predicted_mos.alias("predicted_mos"),
    )
    return ScoringResult(result_df, rmse)
