"""Tests that the models perform well on held-out data and that it never leaks into training."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cellstrata.errors import MissingInputError
from cellstrata.gold import churn_risk
from cellstrata.models import queries
from cellstrata.models.churn import score_churn
from cellstrata.models.handover import score_handovers
from cellstrata.models.training import build_feature_vector
from cellstrata.models.voice_quality import estimate_mos
from cellstrata.silver.load import read_silver, read_silver_datasets
from cellstrata.silver.rules import (
    CUSTOMER_RULES,
    LOG_RULES,
    CALL_TEST_RULES,
    TOWER_RULES,
)
from tests.builders import evaluate, records, silver
from tests.compare import assert_same_rows


def area_under_roc(labels, scores) -> float:
    positive_scores = scores[labels]
    negative_scores = np.sort(scores[~labels])
    doubled_ranks = np.searchsorted(
        negative_scores, positive_scores, "left"
    ) + np.searchsorted(negative_scores, positive_scores, "right")
    return doubled_ranks.mean() / 2 / len(negative_scores)


def test_churn_model_meets_auc_threshold_on_held_out_customers(spark, sample_dir):
    predictions = queries.churn_prediction_model(spark, sample_dir("sf0.1")).toPandas()
    assert (
        predictions.telefone.is_unique
        and predictions.churn_probability.between(0, 1).all()
    )
    held_out = predictions[predictions.held_out]
    assert len(held_out) >= 500
    assert area_under_roc(held_out.desistencia, held_out.churn_probability) >= 0.75


def test_mos_model_halves_rmse_of_mean_baseline(spark, sample_dir):
    predictions = queries.mos_prediction_model(spark, sample_dir("sf0.01")).toPandas()
    assert predictions.predicted_mos.between(1, 5).all()
    assert predictions.mos.isna().equals(predictions.split_name == "unlabelled")
    held_out = predictions[predictions.split_name == "held_out"]
    train_mean = predictions.mos[predictions.split_name == "train"].mean()
    assert len(held_out) >= 500 and (held_out.silver_row_id % 5 == 0).all()
    assert np.linalg.norm(
        held_out.mos - held_out.predicted_mos
    ) <= 0.5 * np.linalg.norm(held_out.mos - train_mean)


def test_handover_model_meets_auc_threshold_on_held_out_phones(spark, sample_dir):
    predictions = queries.handover_prediction_model(
        spark, sample_dir("sf0.01")
    ).toPandas()
    assert predictions.handover_probability.between(0, 1).all()
    assert (predictions.groupby("phone_number").held_out.nunique() == 1).all()
    held_out = predictions[predictions.held_out].dropna(subset="changes_tower")
    assert (
        area_under_roc(
            held_out.changes_tower.astype(bool), held_out.handover_probability
        )
        >= 0.75
    )


def test_handover_label_uses_next_log_in_same_trip(spark, tmp_path):
    trip = [("10:00", "39.7"), ("10:01", "39.7"), ("10:02", "41"), ("10:18", "39.7")]
    logs = silver(
        spark,
        LOG_RULES,
        *(
            {"timestamp_log": f"2026-01-20 {time}", "latitude": lat}
            for time, lat in trip
        ),
    )
    result = score_handovers(
        logs,
        silver(spark, TOWER_RULES, {}, {"cell": "2", "lat": "41"}),
        str(tmp_path / "model"),
    )
    assert records(result.rows, "log_row_id", "changes_tower") == [
        (1, False),
        (2, True),
        (3, None),
        (4, None),
    ]


def test_held_out_churn_labels_do_not_affect_predictions(spark, sample_dir, tmp_path):
    customers, logs, call_tests = read_silver_datasets(
        spark, sample_dir("sf0.01"), churn_risk.INPUTS
    ).values()
    flipped_df = customers.withColumn(
        "churn", F.expr("churn != (silver_row_id % 5 = 0)")
    )
    original_result, flipped_result = (
        score_churn(
            churn_risk.build_customer_days(df, logs, call_tests),
            df,
            str(tmp_path / name),
        )
        for name, df in (("original", customers), ("changed", flipped_df))
    )
    assert_same_rows(
        original_result.rows.drop("desistencia"),
        flipped_result.rows.drop("desistencia"),
    )
    assert original_result.held_out_quality == pytest.approx(
        1 - flipped_result.held_out_quality
    )


def test_held_out_mos_labels_do_not_affect_predictions(spark, awkward_dir, tmp_path):
    call_tests = read_silver(spark, awkward_dir, CALL_TEST_RULES)
    flipped_df = call_tests.withColumn(
        "mos", F.expr("if(silver_row_id % 5 = 0, 6 - mos, mos)")
    )
    original_predictions, flipped_predictions = (
        estimate_mos(df, str(tmp_path / name)).rows
        for name, df in (("a", call_tests), ("b", flipped_df))
    )
    assert_same_rows(original_predictions.drop("mos"), flipped_predictions.drop("mos"))


@pytest.mark.parametrize("churn", ["no", "yes"])
def test_churn_model_handles_single_class_and_missing_features(spark, tmp_path, churn):
    customers = silver(
        spark,
        CUSTOMER_RULES,
        {"churn": churn, "day_charge": None, "account_length": "-1"},
    )
    mart = churn_risk.build_customer_days(
        customers,
        silver(spark, LOG_RULES, {}),
        silver(spark, CALL_TEST_RULES, {"mos": None}),
    )
    result = score_churn(mart, customers, str(tmp_path / "model"))
    assert records(result.rows, "churn_probability") == [(float(churn == "yes"),)]
    assert result.held_out_quality is None


def test_mos_model_requires_at_least_one_training_row(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no row to train on"):
        estimate_mos(
            silver(spark, CALL_TEST_RULES, {"mos": None}), str(tmp_path / "none")
        )
    assert records(
        estimate_mos(silver(spark, CALL_TEST_RULES, {}), str(tmp_path / "one")).rows,
        "predicted_mos",
    ) == [(4,)]


def test_non_finite_features_are_treated_as_missing(spark):
    expected = {4.0: [2, 0], -1.0: [0, 1], np.inf: [0, 1], None: [0, 1]}
    actual = evaluate(
        spark,
        lambda column: vector_to_array(build_feature_vector([f"sqrt({column})"])),
        expected,
        "double",
    )
    assert actual == expected
