"""Predict customer churn probability from the churn risk mart."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstrata.models.training import ScoringResult, classify, is_held_out

logger = logging.getLogger(__name__)

# Log and square root transforms keep outlier accounts, such as test fleets, from dominating the fit.
FEATURES = (
    "sqrt(support_calls)",
    "ln(charges)",
    "ln(tenure)",
    "sqrt(drops_per_day)",
    "sqrt(storm_day_share)",
    "storm_day_share > 0",
    "mean_mos",
    "worst_mos",
)


def score_churn(
    churn_mart_df: DataFrame, customers_df: DataFrame, model_dir: str
) -> ScoringResult:
    """Score every customer. Each is aggregated to one example, so their days never span the train/test split."""
    history_df = churn_mart_df.groupBy("telefone").agg(
        F.bool_or("desistencia").alias("desistencia"),
        F.max("total_chamadas_suporte").alias("support_calls"),
        F.max("receita_em_risco").alias("charges"),
        F.max("tempo_subscrito").alias("tenure"),
        F.avg("total_drops").alias("drops_per_day"),
        F.avg(F.col("afetado_tempestade").cast("int")).alias("storm_day_share"),
        F.avg("qualidade_audio_mos").alias("mean_mos"),
        F.min("qualidade_audio_mos").alias("worst_mos"),
    )
    held_out = is_held_out(F.col("silver_row_id")).alias("held_out")
    split_df = customers_df.select(F.col("phone_number").alias("telefone"), held_out)
    examples_df = history_df.join(split_df, "telefone").withColumn(
        "label", F.col("desistencia").cast("double")
    )
    scored_df, auc = classify(examples_df, FEATURES, model_dir)
    logger.info(
        "Churn model saved in %s; held-out area under the ROC curve: %s", model_dir, auc
    )
    return ScoringResult(
        scored_df.selectExpr(
            "telefone", "desistencia", "held_out", "score AS churn_probability"
        ),
        auc,
    )
