"""Logistic regression models trained on analysts' fraud labels."""

from datetime import datetime

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from tillwatch.functions import risk
from tillwatch.functions.clock import timestamp_literal
from tillwatch.functions.risk import DEFAULT_THRESHOLDS, Thresholds
from tillwatch.operators.joins import lookup_join
from tillwatch.plans.learning.signals import (
    FEATURE_COLUMNS,
    materialize_payment_features,
)
from tillwatch.plans.ledger.payments import keep_latest_versions
from tillwatch.plans.risk.verdicts import with_verdict
from tillwatch.plans.risk.windows import with_trailing_measures
from tillwatch.sources.workspace import cached

# L2 regularization strength: half of this times the sum of squared weights is added to mean loss.
RIDGE_PENALTY = 0.001

# Training stops on convergence, never on the iteration limit.
_UNLIMITED_ITERATIONS = 2**31 - 1

_RULE_WEIGHT_SCHEMA = pa.schema({"term": pa.string(), "weight": pa.float64()})


def predict_fraud_probabilities(
    payments: DataFrame, labels: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on labeled payments before ``cutoff`` and score every payment at or after it.

    A transaction retried after the cutoff shares its label with a scored payment, so it is excluded
    from training to avoid label leakage. If either class is missing from the training data, all
    payments get the smoothed fraud rate.
    """
    features_df = materialize_payment_features(payments)
    is_holdout = col("event_time") >= timestamp_literal(cutoff)
    holdout_df = features_df.filter(is_holdout)
    labeled_df = with_verdict(features_df.filter(~is_holdout), labels)
    holdout_ids = holdout_df.select("transaction_id").distinct()
    train_df = lookup_join(labeled_df, holdout_ids, ["transaction_id"], "anti")

    # Quadratic terms let the model flag both extremes of a feature, such as tiny and huge amounts.
    features = [col(name) ** power for name in FEATURE_COLUMNS for power in (1, 2)]
    with cached(_build_training_examples(train_df, features, lit(1))) as examples:
        fraud_count, legitimate_count = _class_counts(examples)
        if fraud_count and legitimate_count:
            model = _fit(examples, standardization=True, tol=1e-4)
            probability = _probability(model, features)
        else:
            probability = lit((fraud_count + 1) / (fraud_count + legitimate_count + 2))
    return holdout_df.select(
        "insert_seq", "transaction_id", probability.alias("fraud_probability")
    )


def fit_rule_weights(
    inserts: DataFrame, labels: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Fit each rule's contribution to the log odds of fraud, plus the ``intercept``.

    The latest version of each labeled payment in the conformed ``inserts`` is a training example.
    Five rules and a label have only 64 combinations, so the model is fitted to those, weighted by
    count. The result is empty unless both classes are present.
    """
    rules = risk.rule_conditions(thresholds)
    combinations = (
        with_trailing_measures(
            keep_latest_versions(with_verdict(inserts, labels)),
            keep_latest_versions(inserts),
        )
        .groupBy(
            "verdict", *(condition.alias(name) for name, condition in rules.items())
        )
        .agg(count("*").alias("payments"))
    )
    features = [col(name).cast("double") for name in rules]
    weights = []
    with cached(
        _build_training_examples(combinations, features, col("payments"))
    ) as examples:
        if all(_class_counts(examples)):
            model = _fit(examples, standardization=False, tol=1e-9)
            weights = [
                *zip(rules, model.coefficients.tolist()),
                ("intercept", model.intercept),
            ]
    rows = [{"term": term, "weight": weight} for term, weight in weights]
    return inserts.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _RULE_WEIGHT_SCHEMA)
    )


def _build_training_examples(
    labeled_df: DataFrame, features: list[Column], sample_weight: Column
) -> DataFrame:
    return labeled_df.select(
        array_to_vector(array(*features)).alias("features"),
        col("verdict").cast("double").alias("label"),
        sample_weight.cast("double").alias("copies"),
    )


def _class_counts(examples: DataFrame) -> tuple[int, int]:
    """Return the counts of fraudulent and legitimate examples."""
    is_fraud = col("label") == 1
    return tuple(examples.agg(count_if(is_fraud), count_if(~is_fraud)).first())


def _fit(examples: DataFrame, **params: float) -> LogisticRegressionModel:
    base_params = {
        "regParam": RIDGE_PENALTY,
        "weightCol": "copies",
        "maxIter": _UNLIMITED_ITERATIONS,
    }
    return LogisticRegression(**base_params, **params).fit(examples)


def _probability(model: LogisticRegressionModel, features: list[Column]) -> Column:
    """Return the model's probability as a column expression, which Spark compiles into the scan."""
    terms = (
        feature * weight
        for feature, weight in zip(features, model.coefficients.tolist())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
