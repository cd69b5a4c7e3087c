"""Unsupervised detection of payments that are unusual for their user."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, greatest, lit, sqrt

from tillwatch.operators.joins import lookup_join
from tillwatch.plans.learning.signals import (
    FEATURE_COLUMNS,
    materialize_payment_features,
)

# Weight of the global prior in each user's baseline, as a pseudo-count of payments.
PRIOR_PAYMENTS = 50

# Variance floor that keeps the score finite when a feature is constant.
MIN_VARIANCE = 0.01


def outlier_scores(payments: DataFrame) -> DataFrame:
    """Compute ``outlier_score``: the distance from the user's baseline in standard deviations.

    Baselines shrink toward the average user when there are few payments. High-volume users are
    compared with their own history, so volume alone does not make a shared account an outlier. Each
    user has equal weight in that average, regardless of volume.
    """
    features_df = materialize_payment_features(payments)
    moments = {
        f"{name}_{power}": col(name) ** power
        for name in FEATURE_COLUMNS
        for power in (1, 2)
    }
    user_moments = features_df.groupBy("user_id").agg(
        count("*").alias("payments"),
        *(avg(value).alias(name) for name, value in moments.items()),
    )
    global_moments = (
        user_moments.agg(*(avg(name).alias(name) for name in moments)).fillna(0).first()
    )
    user_weight = col("payments") / (col("payments") + PRIOR_PAYMENTS)

    def smoothed_moment(moment: str) -> Column:
        return user_weight * col(moment) + (1 - user_weight) * global_moments[moment]

    def squared_z_score(name: str) -> Column:
        mean = smoothed_moment(f"{name}_1")
        variance = greatest(
            smoothed_moment(f"{name}_2") - mean * mean, lit(MIN_VARIANCE)
        )
        return (col(name) - mean) ** 2 / variance

    score = sqrt(sum(map(squared_z_score, FEATURE_COLUMNS)))
    return lookup_join(features_df, user_moments, ["user_id"]).select(
        "insert_seq", "transaction_id", score.alias("outlier_score")
    )
