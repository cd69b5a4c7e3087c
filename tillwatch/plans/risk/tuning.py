"""Threshold tuning and rule backtesting against fraud verdicts."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from tillwatch.functions import risk
from tillwatch.functions.risk import DEFAULT_THRESHOLDS, Thresholds
from tillwatch.plans.ledger.payments import keep_latest_versions
from tillwatch.plans.risk import windows
from tillwatch.plans.risk.verdicts import with_verdict

# Each grid holds the default threshold plus one lower and one higher value.
AMOUNT_THRESHOLD_GRID = (4000, 8000, 16000)
COUNT_THRESHOLD_GRID = (3, 5, 10)
DEVICE_THRESHOLD_GRID = (2, 3, 5)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def sweep_thresholds(
    payments: DataFrame,
    amount_grid: Sequence[int] = AMOUNT_THRESHOLD_GRID,
    count_grid: Sequence[int] = COUNT_THRESHOLD_GRID,
    device_grid: Sequence[int] = DEVICE_THRESHOLD_GRID,
) -> DataFrame:
    """Count alerts and alerted users for every threshold combination.

    Windows are computed once and prefiltered with the lowest thresholds before being evaluated
    against the full grid.
    """
    grid = {
        "amount_threshold": ("total_amount", amount_grid),
        "count_threshold": ("transaction_count", count_grid),
        "device_threshold": ("distinct_devices", device_grid),
    }

    def explode_grid(df: DataFrame) -> DataFrame:
        for threshold, (_, values) in grid.items():
            df = df.withColumn(threshold, explode(lit(sorted(set(values)))))
        return df

    rules = risk.rule_conditions()
    threshold_checks = [
        col(measure) >= col(threshold) for threshold, (measure, _) in grid.items()
    ]
    min_thresholds = Thresholds(min(amount_grid), min(count_grid), min(device_grid))
    per_user = (
        explode_grid(
            windows.window_runs(payments).filter(risk.is_alerting(min_thresholds))
        )
        .filter(reduce(or_, threshold_checks, rules["travel"] | rules["structuring"]))
        .groupBy(*grid, "user_id")
        .agg(F.sum(windows.run_length()).alias("alerts"))
    )
    zero_counts = explode_grid(
        payments.sparkSession.range(1).select(lit(0).alias("alerts"))
    )
    return (
        per_user.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(*grid)
        .agg(F.sum("alerts").alias("alerts"), count("user_id").alias("users"))
    )


def measure_quantiles(
    payments: DataFrame, per_milles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate quantiles of amount, transaction count and device count over all user windows."""
    probabilities = [per_mille / 1000 for per_mille in per_milles]

    def approx_quantiles(measure: str) -> Column:
        return percentile_approx(
            col(measure).cast("double"), probabilities, QUANTILE_ACCURACY
        )

    summary = windows.explode_windows(windows.window_runs(payments)).agg(
        count("*").alias("windows"),
        approx_quantiles("total_amount").alias("amount"),
        approx_quantiles("transaction_count").alias("count"),
        approx_quantiles("distinct_devices").alias("devices"),
    )
    return (
        summary.unpivot("windows", None, "measure", "estimates")
        .select(
            "measure", "windows", posexplode("estimates").alias("place", "estimate")
        )
        .select(
            "measure",
            get(lit(list(per_milles)), "place").alias("per_mille"),
            "windows",
            "estimate",
        )
    )


def backtest(
    inserts: DataFrame, labels: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute a confusion matrix for each rule and for all rules combined (``any``).

    A triggered rule flags every payment in the window. ``inserts`` holds conformed rows, including
    superseded versions; only the latest version of each payment is counted.
    """
    rules = risk.rule_conditions(thresholds) | {"any": risk.is_alerting(thresholds)}
    flagged_minutes = (
        windows.explode_covered_minutes(
            windows.window_runs(keep_latest_versions(inserts)).filter(rules["any"])
        )
        .groupBy("user_id", "minute")
        .agg(
            *(
                bool_or(condition).alias(f"by_{name}")
                for name, condition in rules.items()
            )
        )
    )
    labeled = windows.join_on_user_minute(
        keep_latest_versions(with_verdict(inserts, labels)), flagged_minutes, "left"
    )
    is_fraud = col("verdict")
    confusion_matrices = []
    for name in rules:
        is_flagged = coalesce(f"by_{name}", lit(False))
        confusion_matrices.append(
            struct(
                lit(name).alias("rule_name"),
                count_if(is_flagged & is_fraud).alias("caught"),
                count_if(~is_flagged & is_fraud).alias("missed"),
                count_if(is_flagged & ~is_fraud).alias("false_alarms"),
                count_if(~is_flagged & ~is_fraud).alias("cleared"),
            )
        )
    return labeled.agg(array(*confusion_matrices).alias("lines")).select(
        inline("lines")
    )
