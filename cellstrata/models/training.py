"""Shared model utilities: feature vectors, training, persistence and the train/test split.

All models are linear in engineered features, so training takes only a few aggregations over the rows and
the fit does not depend on how they are partitioned or sampled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstrata.errors import MissingInputError
from cellstrata.operators.staging import stage

HOLDOUT_MODULUS = 5
# A small ridge penalty keeps the fit well defined when features are collinear.
RIDGE_PENALTY = 1e-3


class ScoringResult(NamedTuple):
    """All rows with their ``score``, and the evaluation metric on the held-out set (None if that set is empty)."""

    rows: DataFrame
    held_out_quality: float | None


def is_held_out(identifier: Column) -> Column:
    return F.pmod(identifier, HOLDOUT_MODULUS) == 0


def train_and_score(
    examples_df: DataFrame,
    features: Sequence[str],
    estimator: Estimator,
    model_dir: str,
) -> tuple[DataFrame, DataFrame | None]:
    """Fit a model on rows that have a ``label`` and are not ``held_out``, then save and reload it.

    ``features`` are SQL expressions. Returns the reloaded model's predictions for all rows, and for the
    labelled held-out rows (None if there are none).
    """
    is_labelled = F.isnotnull("label")
    held_out = F.col("held_out")
    staged = stage(
        examples_df,
        training=F.count_if(is_labelled & ~held_out),
        testing=F.count_if(is_labelled & held_out),
    )
    if not staged.totals["training"]:
        raise MissingInputError("There is no row to train on")
    features_df = staged.rows.withColumn("features", build_feature_vector(features))
    model: Model = estimator.fit(features_df.where(is_labelled & ~held_out))
    model.save(model_dir)
    predictions_df = type(model).load(model_dir).transform(features_df)
    return predictions_df, (
        predictions_df.where(is_labelled & held_out)
        if staged.totals["testing"]
        else None
    )


def classify(
    examples_df: DataFrame, features: Sequence[str], model_dir: str
) -> ScoringResult:
    """Fit a logistic regression, score each row with the probability of label 1, and report held-out ROC AUC."""
    estimator = LogisticRegression(family="binomial", regParam=RIDGE_PENALTY, tol=1e-4)
    predictions_df, held_out_df = train_and_score(
        examples_df, features, estimator, model_dir
    )
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            held_out_df
        )
        if held_out_df
        else None
    )
    return ScoringResult(
        predictions_df.withColumn("score", vector_to_array(F.col("probability"))[1]),
        auc,
    )


def build_feature_vector(features: Sequence[str]) -> Column:
    """Build a vector of feature values followed by missing-value indicators, imputing 0 for null or non-finite values."""
    finite_exprs = [
        f"if(abs(double({feature})) < double('inf'), double({feature}), NULL)"
        for feature in features
    ]
    values = [f"coalesce({feature}, 0)" for feature in finite_exprs]
    missing_indicators = [f"double({feature} IS NULL)" for feature in finite_exprs]
    return array_to_vector(F.expr(f"array({', '.join(values + missing_indicators)})"))
