"""Current and historical data freshness of the stored payments."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lag,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from tillwatch.functions.clock import (
    DAY,
    HOUR,
    MICROS,
    MINUTE,
    ceil_div,
    epoch_micros,
    floor_div,
)
from tillwatch.operators.measures import total
from tillwatch.operators.ordered import (
    as_of_join,
    fixed_slices,
    with_running_aggregates,
)
from tillwatch.plans.monitoring.scrapes import GAUGES
from tillwatch.schemas import PAYMENT_KEY

THROUGHPUT_ROUTE = "/v2/throughput"
GAUGE_STEP_SECONDS = 10
TICKS_PER_SLICE = 4096


def lag_at_requests(
    request_log: DataFrame, payments: DataFrame, route: str = THROUGHPUT_ROUTE
) -> DataFrame:
    """Compute the age of the latest stored payment as of each successful request to ``route``."""
    requests = (
        request_log.filter((col("route") == route) & (col("status_code") == 200))
        .select("request_id", "requested_at")
        .distinct()
    )
    # Only the first arrival for each event-time second can advance the latest event time.
    first_arrivals = payments.groupBy(col("event_time").alias("latest_event_time")).agg(
        F.min("inserted_at").alias("requested_at")
    )
    joined = as_of_join(
        requests, first_arrivals, [], "requested_at", "request_id", "latest_event_time"
    )
    lag_micros = unix_micros("requested_at") - unix_micros("latest_event_time")
    return joined.withColumn("lag_ms", lag_micros / 1000)


def merchant_inactivity_gaps(payments: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the age of each merchant's latest payment and the longest gap between its payments.

    Gaps are computed within each day first, leaving one row per merchant and day from which to
    compute the gaps between days.
    """

    def merge_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
        gap = col("first") - lag("last").over(
            Window.partitionBy(*keys).orderBy("first")
        )
        return (
            intervals.withColumn("pause", greatest("pause", gap))
            .groupBy(*keys)
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.max("pause").alias("pause"),
            )
        )

    epoch_second = col("first")
    active_seconds = (
        payments.select("merchant_id", unix_seconds("event_time").alias("first"))
        .distinct()
        .withColumns({"last": epoch_second, "day": floor_div(epoch_second, DAY)})
        .withColumn("pause", lit(None).cast("long"))
    )
    return merge_intervals(
        merge_intervals(active_seconds, "merchant_id", "day"), "merchant_id"
    ).select(
        "merchant_id",
        timestamp_seconds("last").alias("latest_event_time"),
        (epoch_micros(as_of) // 1000 - col("last") * 1000).alias("lag_ms"),
        col("pause").alias("longest_silence_s"),
    )


def gauge_series(
    payments: DataFrame,
    alerts: DataFrame,
    start: datetime,
    end: datetime,
    step_seconds: int = GAUGE_STEP_SECONDS,
) -> DataFrame:
    """Reconstruct the three health gauges as of every tick from ``start`` to ``end``.

    Each row emits +1 at the first tick where it is visible and -1 when it expires. Each gauge is
    a running total of these deltas, which avoids a cross join between rows and ticks.
    """
    start_micros = epoch_micros(start)
    step_micros = step_seconds * MICROS
    num_ticks = (epoch_micros(end) - start_micros) // step_micros + 1
    stored_gauge, last_minute_gauge, last_hour_gauge = GAUGES

    def arrival_tick(time_column: str) -> Column:
        return greatest(
            ceil_div(unix_micros(time_column) - start_micros, step_micros), lit(0)
        )

    def expiry_tick(time_column: str, ttl_seconds: int) -> Column:
        return (
            floor_div(
                unix_micros(time_column) + (ttl_seconds * MICROS - start_micros),
                step_micros,
            )
            + 1
        )

    def build_deltas(
        df: DataFrame,
        arrival: Column,
        expiry: Column,
        windowed_gauge: str,
        *cumulative_gauges: str,
    ) -> DataFrame:
        delta = col("change")
        return df.withColumn("change", explode(lit([1, -1]))).select(
            when(delta > 0, arrival).otherwise(greatest(arrival, expiry)).alias("id"),
            delta.alias(windowed_gauge),
            *(greatest(delta, lit(0)).alias(name) for name in cumulative_gauges),
        )

    first_arrivals = payments.groupBy(*PAYMENT_KEY).agg(
        F.min("inserted_at").alias("known_at")
    )
    payment_deltas = build_deltas(
        first_arrivals,
        arrival_tick("known_at"),
        expiry_tick("event_time", MINUTE),
        last_minute_gauge,
        stored_gauge,
    )
    alert_deltas = build_deltas(
        alerts,
        arrival_tick("calculated_at"),
        expiry_tick("calculated_at", HOUR),
        last_hour_gauge,
    )
    tick_deltas = (
        payments.sparkSession.range(num_ticks)
        .withColumns({name: lit(0) for name in GAUGES})
        .unionByName(payment_deltas, allowMissingColumns=True)
        .unionByName(alert_deltas, allowMissingColumns=True)
        .filter(col("id") < num_ticks)
        .groupBy("id")
        .agg(*(F.sum(name).alias(f"{name}_change") for name in GAUGES))
    )
    running_totals = {name: total(col(f"{name}_change")) for name in GAUGES}
    slicing = fixed_slices(floor_div(col("id"), TICKS_PER_SLICE))
    return with_running_aggregates(
        tick_deltas, [], ["id"], slicing, running_totals
    ).select(
        timestamp_micros(col("id") * step_micros + start_micros).alias("tick"), *GAUGES
    )
