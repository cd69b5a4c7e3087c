"""Test model quality on held-out data and check for data leakage."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.builders import at, conformed_payments, make_df, merchant_partial, payment
from tests.compare import sorted_rows, sql_result
from tillwatch.definitions import sql_for
from tillwatch.plans.learning.fraud import RIDGE_PENALTY, predict_fraud_probabilities
from tillwatch.plans.learning.volumes import hourly_forecast
from tillwatch.schemas import MERCHANT_HOUR

LAST_DAY = datetime(2026, 3, 4)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    is_fraud = labels.astype(bool)
    u_statistic = (
        scores.rank()[is_fraud].sum() - is_fraud.sum() * (is_fraud.sum() + 1) / 2
    )
    return u_statistic / (is_fraud.sum() * (~is_fraud).sum())


def test_classifier_auc_on_held_out_day(results, snapshots):
    scored = results("fraud_classifier", "large").to_pandas()
    labeled = scored.merge(
        sql_result(sql_for("verdicts"), snapshots["large"]).to_pandas()
    )
    assert scored["fraud_probability"].between(0, 1).all()
    assert area_under_roc(labeled["fraud_probability"], labeled["verdict"]) > 0.85


def test_classifier_scores_each_current_payment_on_last_day(results, snapshots):
    expected_sql = f"SELECT insert_seq FROM ({sql_for('current_payments')}) WHERE event_time >= '{LAST_DAY}'"
    scored = results("fraud_classifier", "awkward")
    assert sorted_rows(scored, "insert_seq") == sorted_rows(
        sql_result(expected_sql, snapshots["awkward"])
    )
    assert scored.to_pandas()["fraud_probability"].between(0, 1).all()


def test_classifier_has_no_leakage_from_future_payments_or_held_out_labels(spark):
    training_payments = [
        payment(f"user{n % 5}", at(3 * n), 10 ** (n % 4)) for n in range(40)
    ]
    retried_payment = payment(
        "user0", LAST_DAY, 1000, transaction_id=training_payments[0]["transaction_id"]
    )
    future_payment = payment(
        "user0", LAST_DAY + timedelta(seconds=1), 9000, latitude=-50.0
    )

    def predict_probability(payments: list[dict], verdict: bool) -> float:
        verdicts = {
            row["transaction_id"]: row["amount"] > 500 for row in training_payments
        }
        verdicts[retried_payment["transaction_id"]] = verdict
        labels = [
            {
                "transaction_id": transaction_id,
                "is_fraud": is_fraud,
                "labeled_at": LAST_DAY,
            }
            for transaction_id, is_fraud in verdicts.items()
        ]
        input_dfs = conformed_payments(spark, payments), make_df(
            spark, labels, "fraud_labels"
        )
        return sorted_rows(predict_fraud_probabilities(*input_dfs, LAST_DAY))[0][2]

    baseline = predict_probability([*training_payments, retried_payment], False)
    assert baseline > 0.5
    assert predict_probability(
        [*training_payments, retried_payment, future_payment], True
    ) == pytest.approx(baseline, rel=1e-4)


def test_outlier_scores_rank_fraud_high_without_labels(results):
    scored = results("payment_outlier_scores", "large").to_pandas()
    labeled = scored.dropna(subset="verdict")
    assert area_under_roc(labeled["outlier_score"], labeled["verdict"]) > 0.75


def test_every_current_payment_has_a_finite_outlier_score(results, snapshots):
    expected_sql = f"""
        SELECT insert_seq, verdict
        FROM ({sql_for("current_payments")})
        LEFT JOIN ({sql_for("verdicts")}) USING (transaction_id)
    """
    scored = results("payment_outlier_scores", "awkward")
    actual = sorted_rows(scored, "insert_seq", "verdict")
    assert actual == sorted_rows(sql_result(expected_sql, snapshots["awkward"]))
    assert np.isfinite(scored["outlier_score"].to_numpy()).all()


@pytest.mark.parametrize("snapshot", ["awkward", "typical"])
def test_rule_weights_match_newtons_method(results, snapshots, snapshot):
    labeled_sql = f"""
        FROM ({sql_for("trailing_measures")}) JOIN ({sql_for("verdicts")}) USING (transaction_id)
    """
    examples = sql_result(labeled_sql, snapshots[snapshot]).to_pandas()
    rules = ["amount", "count", "devices", "travel", "structuring"]
    features = (
        examples[[f"by_{rule}" for rule in rules]].assign(intercept=1).to_numpy(float)
    )
    penalty = np.diag([RIDGE_PENALTY] * 5 + [0]) * len(features)
    weights = np.zeros(6)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (probs - examples["verdict"].to_numpy(float))
            + penalty @ weights
        )
        weights -= np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features + penalty, gradient
        )

    expected = dict(zip([*rules, "intercept"], weights))
    assert dict(sorted_rows(results("risk_weight_fit", snapshot))) == pytest.approx(
        expected, abs=2e-3
    )


def test_forecast_outperforms_seasonal_naive_baseline(results, snapshots):
    previous_day_sql = """
        SELECT merchant_id, hour_start + INTERVAL 1 DAY, sum(transaction_count)::BIGINT
        FROM merchant_partials GROUP BY ALL
    """
    naive_forecast = {
        row[:2]: row[2]
        for row in sorted_rows(sql_result(previous_day_sql, snapshots["large"]))
    }
    rows = sorted_rows(results("merchant_volume_forecast", "large"))
    model_error = sum((actual - predicted) ** 2 for _, _, actual, predicted in rows)
    naive_error = sum((row[2] - naive_forecast.get(row[:2], 0)) ** 2 for row in rows)
    assert model_error < 0.7 * naive_error


def test_forecast_trains_only_on_earlier_days(spark):
    nine_am = LAST_DAY + timedelta(hours=9)
    training_rows = [
        merchant_partial("bakery", nine_am - timedelta(days=lag), payments=4)
        for lag in (1, 2, 3)
    ]
    held_out_rows = [
        merchant_partial("bakery", nine_am, payments=500),
        merchant_partial("opens today", nine_am),
    ]
    forecast_df = hourly_forecast(
        make_df(spark, training_rows + held_out_rows, MERCHANT_HOUR), LAST_DAY
    )
    assert sorted_rows(forecast_df) == [
        ("bakery", hour, *((500, pytest.approx(4)) if hour == nine_am else (0, 0)))
        for hour in (LAST_DAY + timedelta(hours=n) for n in range(24))
    ]
