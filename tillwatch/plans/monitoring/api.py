"""Traffic and latency metrics from the API request log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from tillwatch.functions.clock import MINUTE, period_number, utc_day, window_ends
from tillwatch.functions.histograms import (
    LATENCY_BOUNDS,
    bound_label,
    bucket,
    bucket_quantile,
)

# The request rate uses a one-minute window that slides every ten seconds.
RATE_STEP_SECONDS = 10
RATE_WINDOW_SECONDS = MINUTE

# The relative rank error of approximate percentiles is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

_BUCKETS = {f"within_{index}": bound for index, bound in enumerate(LATENCY_BOUNDS)}


def filter_completed_requests(request_log: DataFrame) -> DataFrame:
    """Return completed requests with ``path``: the matched route, falling back to the URL path."""
    is_completed = col("status_code").isNotNull() & col("duration_s").isNotNull()
    return request_log.filter(is_completed).withColumn(
        "path", coalesce("route", "url_path")
    )


def deduplicate_requests(request_log: DataFrame, *columns: str) -> DataFrame:
    """Select the id and ``columns`` of each completed request, dropping duplicate log entries."""
    return (
        filter_completed_requests(request_log).select("request_id", *columns).distinct()
    )


def counts(request_log: DataFrame) -> DataFrame:
    """Count requests by method, path and status."""
    labels = ("http_method", "path", "status_code")
    return (
        deduplicate_requests(request_log, *labels)
        .groupBy(*labels)
        .agg(count("*").alias("requests"))
    )


def window_counts(requests: DataFrame) -> DataFrame:
    """Count deduplicated ``requests`` by path and status in one-minute windows sliding by 10s."""
    step = period_number("requested_at", RATE_STEP_SECONDS).alias("step")
    return (
        requests.groupBy(step, "path", "status_code")
        .count()
        .withColumn(
            "window_end", window_ends("step", RATE_STEP_SECONDS, RATE_WINDOW_SECONDS)
        )
        .groupBy("window_end", "path", "status_code")
        .agg(F.sum("count").alias("requests"))
    )


def with_rate(windowed_counts: DataFrame) -> DataFrame:
    """Add ``per_second``, the request rate of each window."""
    return windowed_counts.withColumn(
        "per_second", col("requests") / RATE_WINDOW_SECONDS
    )


def rates(request_log: DataFrame) -> DataFrame:
    """Compute requests per second by path and status in one-minute windows sliding by 10s."""
    return with_rate(
        window_counts(
            deduplicate_requests(request_log, "requested_at", "path", "status_code")
        )
    )


def _bucket_counts() -> list[Column]:
    duration = col("duration_s")
    return [count_if(duration <= bound).alias(name) for name, bound in _BUCKETS.items()]


def build_latency_histogram(request_log: DataFrame) -> DataFrame:
    """Build a cumulative latency histogram per method and path, one row per upper bound ``le``."""
    labels = ("http_method", "path")
    bucket_structs = [
        struct(lit(bound_label(bound)).alias("le"), col(name).alias("requests"))
        for name, bound in _BUCKETS.items()
    ]
    return (
        deduplicate_requests(request_log, *labels, "duration_s")
        .groupBy(*labels)
        .agg(*_bucket_counts(), F.sum("duration_s").alias("total_seconds"))
        .select(*labels, inline(array(*bucket_structs)), "total_seconds")
    )


def windowed_latency(
    request_log: DataFrame, quantile: float = 0.95, window_minutes: int = 5
) -> DataFrame:
    """Estimate a latency quantile (``latency_s``) per path and sliding window from histograms."""
    buckets = array(
        *(bucket(lit(bound), F.sum(name)) for name, bound in _BUCKETS.items())
    )
    return (
        deduplicate_requests(request_log, "requested_at", "path", "duration_s")
        .groupBy(period_number("requested_at", MINUTE).alias("minute"), "path")
        .agg(count("*").alias("requests"), *_bucket_counts())
        .withColumn(
            "window_end", window_ends("minute", MINUTE, window_minutes * MINUTE)
        )
        .groupBy("window_end", "path")
        .agg(F.sum("requests").alias("requests"), buckets.alias("buckets"))
        .withColumn(
            "latency_s", bucket_quantile(col("buckets"), col("requests"), quantile)
        )
        .drop("buckets")
    )


def daily_percentiles(
    request_log: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of the raw durations per day and route."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        deduplicate_requests(request_log, "requested_at", "route", "duration_s")
        .groupBy(utc_day("requested_at").alias("request_date"), "route")
        .agg(
            count("*").alias("requests"),
            percentile_approx("duration_s", quantiles, PERCENTILE_ACCURACY).alias(
                "found"
            ),
        )
        .select("*", posexplode("found").alias("place", "latency_s"))
        .withColumn("pct", get(lit(list(percentiles)), "place"))
        .select("request_date", "route", "pct", "requests", "latency_s")
    )
