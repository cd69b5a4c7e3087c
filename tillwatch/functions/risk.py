"""Risk model: five rules, an alert reason and a score computed from per-user window metrics.

The expressions read the columns ``total_amount``, ``transaction_count``, ``distinct_devices``,
``max_single_amount`` and ``velocity_kmh``. They are shared by batch and streaming jobs.
"""

from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, least, lit, sqrt, try_divide, when

# Impossible travel: distances are planar, and distant payments in one second get a sentinel speed.
KM_PER_DEGREE = 111.0
IMPOSSIBLE_KMH = 1000.0
SAME_PLACE_KM = 10.0
SIMULTANEOUS_KMH = 9999.0

# Structuring: several payments with a large total, each below the reporting limit.
STRUCTURING_MIN_PAYMENTS = 3
STRUCTURING_MIN_TOTAL = 9000.0
REPORTING_LIMIT = 10000.0

# Points each metric contributes when exactly at its threshold, and the cap on the total score.
RULE_POINTS = {
    "amount": 30.0,
    "count": 15.0,
    "devices": 15.0,
    "structuring": 80.0,
    "travel": 80.0,
}
MAX_SCORE = 100.0

# Alert reasons shown to analysts, most severe first, mapped to the rules they require.
REASONS = {
    "impossible_travel": ("travel",),
    "structuring_burst": ("structuring",),
    "device_fanout": ("devices",),
    "high_amount_and_velocity": ("amount", "count"),
    "high_amount": ("amount",),
    "high_transaction_velocity": ("count",),
}


@dataclass(frozen=True)
class Thresholds:
    """Configurable alert thresholds for total amount, payment count and device count."""

    amount: float = 8000.0
    count: int = 5
    devices: int = 3

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if not value > 0:
                raise ValueError(
                    f"the {name} threshold must be positive, not {value!r}"
                )


DEFAULT_THRESHOLDS = Thresholds()


def distance_km(lat_delta: Column, lon_delta: Column) -> Column:
    """Return the planar distance in km, without wrapping at the antimeridian."""
    return KM_PER_DEGREE * sqrt(lat_delta * lat_delta + lon_delta * lon_delta)


def speed_kmh(km: Column, seconds: Column) -> Column:
    """Return the speed in km/h needed to cover ``km`` in ``seconds``."""
    zero_duration_speed = when(km > SAME_PLACE_KM, SIMULTANEOUS_KMH).otherwise(0.0)
    return coalesce(try_divide(3600 * km, seconds), zero_duration_speed)


def is_structuring() -> Column:
    """Return whether the window suggests a large payment split to evade the reporting limit."""
    return (
        (col("transaction_count") >= STRUCTURING_MIN_PAYMENTS)
        & (col("total_amount") >= STRUCTURING_MIN_TOTAL)
        & (col("max_single_amount") < REPORTING_LIMIT)
    )


def _measures_and_limits(thresholds: Thresholds) -> dict[str, tuple[Column, float]]:
    return {
        "amount": (col("total_amount"), thresholds.amount),
        "count": (col("transaction_count"), thresholds.count),
        "devices": (col("distinct_devices"), thresholds.devices),
        "structuring": (is_structuring().cast("int"), 1),
        "travel": (col("velocity_kmh"), IMPOSSIBLE_KMH),
    }


def rule_conditions(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> dict[str, Column]:
    """Return each rule's boolean condition, keyed by rule name."""
    rules = _measures_and_limits(thresholds)
    return {name: metric >= limit for name, (metric, limit) in rules.items()}


def is_alerting(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return whether any rule is triggered."""
    return reduce(or_, rule_conditions(thresholds).values())


def risk_score(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return the capped, weighted sum of metric-to-threshold ratios, including those below 1."""
    rules = _measures_and_limits(thresholds)
    points = sum(
        RULE_POINTS[name] * metric / limit for name, (metric, limit) in rules.items()
    )
    return least(points, lit(MAX_SCORE))


def alert_reason(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return the most severe matching alert reason, or null if no rule is triggered."""
    conditions = rule_conditions(thresholds)
    reason_exprs = [
        when(reduce(and_, (conditions[rule] for rule in required_rules)), name)
        for name, required_rules in REASONS.items()
    ]
    return coalesce(*reason_exprs)
