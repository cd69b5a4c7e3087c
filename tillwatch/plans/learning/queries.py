"""Models fitted to a snapshot. Predictive models hold out the day before ``as_of``."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.inputs import read_all_payments, current_payments
from tillwatch.plans.learning import fraud, outliers, volumes
from tillwatch.plans.risk.verdicts import with_verdict
from tillwatch.sources.snapshot import SNAPSHOT_TIME, read_table

HOLDOUT_PERIOD = timedelta(days=1)


def fraud_classifier(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Predict fraud probability for the last day's payments, training on earlier labeled ones.

    The model is a logistic regression on point-in-time features, for comparison with the
    rule-based risk score.
    """
    labels = read_table(spark, data_dir, "fraud_labels")
    return fraud.predict_fraud_probabilities(
        current_payments(spark, data_dir), labels, as_of - HOLDOUT_PERIOD
    )


def risk_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weight for each alert rule from the fraud labels.

    Each weight is the log odds of fraud that a rule adds when it fires on the ten-minute window
    ending at a payment.
    """
    labels = read_table(spark, data_dir, "fraud_labels")
    return fraud.fit_rule_weights(read_all_payments(spark, data_dir), labels)


def payment_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how unusual each payment is for its user, and attach its label for comparison.

    The score is unsupervised, so it can surface fraud that both rules and analysts have missed.
    """
    scores = outliers.outlier_scores(current_payments(spark, data_dir))
    labels = read_table(spark, data_dir, "fraud_labels")
    return with_verdict(scores, labels, "left").select(*scores.columns, "verdict")


def merchant_volume_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compare each merchant's hourly volume on the last day with a forecast from earlier days.

    A large difference indicates a surge or an outage.
    """
    partials = read_table(spark, data_dir, "merchant_partials")
    return volumes.hourly_forecast(partials, as_of - HOLDOUT_PERIOD)
