"""Predict the probability of an imminent tower handover from a handset's last two radio readings."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstrata.analytics.mobility import with_previous_log
from cellstrata.gold.coverage import get_serving_towers, with_nearest_tower
from cellstrata.models.training import ScoringResult, classify, is_held_out
from cellstrata.operators.staging import stage

logger = logging.getLogger(__name__)

READING_COLUMNS = ("rsrp", "rsrq", "sinr", "velocity_kmh")

# Readings further apart than this belong to different trips.
PREDICTION_HORIZON = timedelta(minutes=15)

FEATURES = (
    "rsrp",
    "rsrq",
    "sinr",
    "ln(1 + velocity_kmh)",
    "velocity_kmh = 0",
    "ln(1 + distance_m)",
    "rsrp - previous.rsrp",
    "sinr - previous.sinr",
    "ln(1 + distance_m) - ln(1 + previous.distance_m)",
    "tower_row_id != previous.tower_row_id",
)


def score_handovers(
    logs_df: DataFrame, towers_df: DataFrame, model_dir: str
) -> ScoringResult:
    """Score every log that has a phone number.

    ``changes_tower`` indicates whether the phone's next log is at a different tower, and is null if there is no
    next log within the prediction horizon. The train/test split is by phone, so no trip leaks across it.
    """
    state_columns = ["timestamp_log", "tower_row_id", "distance_m", *READING_COLUMNS]
    tower_logs_df = with_nearest_tower(logs_df, get_serving_towers(towers_df)).select(
        "silver_row_id", "phone_number", *state_columns
    )
    with_previous_df = with_previous_log(
        stage(tower_logs_df).rows, ["silver_row_id"], state_columns, "previous"
    )
    reverse_order_df = with_previous_df.withColumn(
        "newest_first", -F.col("silver_row_id")
    )
    with_next_df = with_previous_log(
        reverse_order_df, ["newest_first"], ["timestamp_log", "tower_row_id"], "next"
    )
    examples_df = with_next_df.withColumns(
        {
            "previous": _neighbour_within_horizon("previous"),
            "label": (
                _neighbour_within_horizon("next")["tower_row_id"]
                != F.col("tower_row_id")
            ).cast("double"),
            "held_out": is_held_out(F.xxhash64("phone_number")),
        }
    )
    scored_df, auc = classify(
        examples_df.drop("next", "newest_first"), FEATURES, model_dir
    )
    logger.info(
        "Handover model saved in %s; held-out area under the ROC curve: %s",
        model_dir,
        auc,
    )
    result_df = scored_df.selectExpr(
        "silver_row_id AS log_row_id",
        "phone_number",
        "timestamp_log",
        "tower_row_id",
        "held_out",
        "boolean(label) AS changes_tower",
        "score AS handover_probability",
    )
    return ScoringResult(result_df, auc)


def _neighbour_within_horizon(neighbour: str) -> Column:
    return F.when(
        F.abs(F.col(f"{neighbour}.timestamp_log") - F.col("timestamp_log"))
        <= PREDICTION_HORIZON,
        F.col(neighbour),
    )
