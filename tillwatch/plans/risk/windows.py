"""Per-user risk measures over ten-minute sliding windows with a one-minute slide.

Consecutive windows usually contain the same payments. Such a *run* is stored as one row, bounded by
``first_start`` and ``last_start`` in epoch minutes, so jobs can score or count it once and explode
it into individual windows only at the end.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    theta_sketch_estimate,
    timestamp_seconds,
    unix_seconds,
)

from tillwatch.functions import risk
from tillwatch.functions.clock import MINUTE, period_number, period_start
from tillwatch.functions.money import from_cents, to_cents
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.measures import (
    Measure,
    distinct_sketch,
    max_measure,
    min_measure,
    partial_aggregates,
    total,
)
from tillwatch.operators.trailing import (
    aggregate_trailing_at_events,
    aggregate_trailing_runs,
)

WINDOW_MINUTES = 10

# 2**9 hashes: exact up to 512 devices, with a standard error of 4.4% above that.
DEVICE_SKETCH_BITS = 9


def payment_measures() -> dict[str, Measure]:
    """Return the mergeable aggregates from which the risk measures are derived."""
    epoch_seconds = unix_seconds("event_time")
    return {
        "cents": total(to_cents("amount")),
        "transaction_count": total(lit(1)),
        "max_single_amount": max_measure(col("amount")),
        "south": min_measure(col("latitude")),
        "north": max_measure(col("latitude")),
        "west": min_measure(col("longitude")),
        "east": max_measure(col("longitude")),
        "first_second": min_measure(epoch_seconds),
        "last_second": max_measure(epoch_seconds),
    }


def with_risk_measures(aggregated: DataFrame) -> DataFrame:
    """Derive the risk rules' input columns from aggregated :func:`payment_measures`."""
    spreads = aggregated.withColumns(
        {
            "total_amount": from_cents(col("cents")),
            "latitude_spread": col("north") - col("south"),
            "longitude_spread": col("east") - col("west"),
            "time_spread_sec": col("last_second") - col("first_second"),
        }
    )
    spread_km = risk.distance_km(col("latitude_spread"), col("longitude_spread"))
    return spreads.withColumns(
        {
            "geo_spread_km": spread_km,
            "velocity_kmh": risk.speed_kmh(spread_km, col("time_spread_sec")),
            "is_structuring": risk.is_structuring().cast("int"),
        }
    )


def event_minute() -> Column:
    """Return ``event_time`` as whole minutes since the Unix epoch."""
    return period_number("event_time", MINUTE)


def _runs(
    payments: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    distinct_col: str | None,
) -> DataFrame:
    runs = aggregate_trailing_runs(
        payments, keys, event_minute(), WINDOW_MINUTES, measures, distinct_col
    )
    return runs.withColumns(
        {
            "first_start": col("first_tick") - (WINDOW_MINUTES - 1),
            "last_start": col("last_tick") - (WINDOW_MINUTES - 1),
        }
    ).withColumnRenamed("distinct_values", "distinct_devices")


def window_runs(
    payments: DataFrame,
    keys: Sequence[str] = ("user_id",),
    *,
    count_devices: bool = True
) -> DataFrame:
    """Compute the risk measures per run. Skipping the exact device count saves two shuffles."""
    distinct_col = "device_fingerprint" if count_devices else None
    return with_risk_measures(_runs(payments, keys, payment_measures(), distinct_col))


def minute_measures(payments: DataFrame) -> DataFrame:
    """Pre-aggregate :func:`payment_measures` by user, device and ``minute``.

    These partial aggregates are sufficient to compute the window measures.
    """
    by_minute = payments.groupBy(
        "user_id", "device_fingerprint", event_minute().alias("minute")
    )
    return by_minute.agg(*partial_aggregates(payment_measures()))


def window_runs_from_minutes(partials: DataFrame) -> DataFrame:
    """Compute :func:`window_runs` from :func:`minute_measures`; a minute may have several rows."""
    measures = {
        name: replace(measure, start=measure.merge(col(name)))
        for name, measure in payment_measures().items()
    }
    timestamped = partials.withColumn("event_time", period_start(col("minute"), MINUTE))
    return with_risk_measures(
        _runs(timestamped, ["user_id"], measures, "device_fingerprint")
    )


def sketched_device_runs(payments: DataFrame) -> DataFrame:
    """Compute runs with a payment count and a bounded-memory estimate of distinct devices."""
    measures = {
        "transaction_count": total(lit(1)),
        "devices": distinct_sketch(col("device_fingerprint"), DEVICE_SKETCH_BITS),
    }
    runs = _runs(payments, ["user_id"], measures, None)
    return runs.withColumn("distinct_devices", theta_sketch_estimate("devices"))


def run_length() -> Column:
    """Return the number of windows in a run."""
    return col("last_start") - col("first_start") + 1


def explode_windows(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per window, with ``window_start`` and exclusive ``window_end``."""
    start = col("start_minute")
    return runs.withColumn(
        "start_minute", explode(sequence("first_start", "last_start"))
    ).withColumns(
        {
            "window_start": period_start(start, MINUTE),
            "window_end": period_start(start + WINDOW_MINUTES, MINUTE),
        }
    )


def explode_covered_minutes(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per ``minute``, clipped to the windows containing that minute.

    Once aggregated by user and minute, the result can be equi-joined to payments without fan-out.
    """
    minute = col("minute")
    max_offset = WINDOW_MINUTES - 1
    return runs.withColumn(
        "minute", explode(sequence("first_start", col("last_start") + max_offset))
    ).withColumns(
        {
            "first_start": greatest("first_start", minute - max_offset),
            "last_start": least("last_start", minute),
        }
    )


def join_on_user_minute(
    payments: DataFrame, user_minutes: DataFrame, how: str
) -> DataFrame:
    """Join payments to ``user_minutes`` on ``user_id`` and event ``minute``."""
    with_minute = payments.withColumn("minute", event_minute())
    return lookup_join(with_minute, user_minutes, ["user_id", "minute"], how)


def trailing_measures(payments: DataFrame) -> DataFrame:
    """Compute trailing ten-minute risk measures for each user and payment ``event_time``."""
    aggregated = aggregate_trailing_at_events(
        payments,
        ["user_id"],
        unix_seconds("event_time"),
        WINDOW_MINUTES * MINUTE,
        payment_measures(),
        "device_fingerprint",
    )
    return (
        with_risk_measures(aggregated)
        .withColumn("event_time", timestamp_seconds("tick"))
        .withColumnRenamed("distinct_values", "distinct_devices")
    )


def with_trailing_measures(
    payments: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Add the user's trailing ten-minute measures, including the payment's own second.

    If ``payments`` is a subset, pass the full set of payments as ``history``.
    """
    measures = trailing_measures(payments if history is None else history)
    return lookup_join(payments, measures, ["user_id", "event_time"])
