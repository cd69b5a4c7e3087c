"""Forecast hourly payment volume per merchant."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, pmod, posexplode, when

from tillwatch.functions.clock import (
    DAY,
    HOUR,
    MICROS,
    epoch_micros,
    period_number,
    period_start,
)

HOURS = range(DAY // HOUR)

# Exponential decay of daily volume, with a half-life of one week.
DAILY_DECAY = 0.5 ** (1 / 7)

# Weight of the global prior in each merchant's hourly profile, as a pseudo-count of payments.
PRIOR_PAYMENTS = 1000


def hourly_forecast(partials: DataFrame, day: datetime) -> DataFrame:
    """Return expected and actual payment counts per known merchant and hour of the UTC ``day``.

    The forecast is the merchant's exponentially weighted daily volume, distributed by its hourly
    profile. That profile shrinks toward the global one when the merchant has little history. Only
    earlier days are used for fitting.
    """
    target_day = epoch_micros(day) // (DAY * MICROS)
    days_ago = col("days_ago")
    volume = col("transaction_count")
    hour = pmod(period_number("hour_start", HOUR), lit(len(HOURS)))
    decayed_volume = when(days_ago > 0, volume * F.pow(lit(DAILY_DECAY), days_ago - 1))

    def sum_by_hour(value: Column) -> Column:
        return array(*(coalesce(F.sum(when(hour == h, value)), lit(0)) for h in HOURS))

    with_days_ago = partials.withColumn(
        "days_ago", target_day - period_number("hour_start", DAY)
    )
    global_profile = with_days_ago.agg(sum_by_hour(decayed_volume)).first()[0]
    prior = [
        PRIOR_PAYMENTS * hour_volume / (sum(global_profile) or 1)
        for hour_volume in global_profile
    ]
    merchant_stats = (
        with_days_ago.filter(days_ago >= 0)
        .groupBy("merchant_id")
        .agg(
            F.max(days_ago).alias("days_known"),
            F.sum(decayed_volume).alias("recent"),
            sum_by_hour(decayed_volume).alias("rhythm"),
            sum_by_hour(when(days_ago == 0, volume)).alias("actual"),
        )
        .filter(col("days_known") > 0)
    )
    weighted_days = (1 - F.pow(lit(DAILY_DECAY), "days_known")) / (1 - DAILY_DECAY)
    hourly_share = (get("rhythm", "hour") + get(lit(prior), "hour")) / (
        col("recent") + PRIOR_PAYMENTS
    )
    return merchant_stats.select(
        "*", posexplode("actual").alias("hour", "actual_count")
    ).select(
        "merchant_id",
        period_start(col("hour").cast("long") + target_day * len(HOURS), HOUR).alias(
            "hour_start"
        ),
        "actual_count",
        (col("recent") / weighted_days * hourly_share).alias("expected_count"),
    )
