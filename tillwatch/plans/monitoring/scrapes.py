"""Request rates, latency and outage detection from metrics scraped from API instances."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    unix_micros,
    when,
)

from tillwatch.functions.clock import (
    HOUR,
    MICROS,
    MINUTE,
    floor_div,
    period_number,
    period_start,
    seconds_between,
    window_ends,
)
from tillwatch.functions.histograms import bucket, bucket_quantile
from tillwatch.operators.ordered import Slicing, fixed_slices, with_previous_row
from tillwatch.plans.monitoring.api import with_rate
from tillwatch.sources.workspace import materialize

# Metrics exposed by each instance.
REQUEST_COUNTER = "requests_total"
LATENCY_COUNTER = "request_seconds_bucket"
GAUGES = ("transactions_total", "transactions_last_minute", "anomalies_last_hour")

SERIES_LABELS = ("instance_id", "http_method", "route", "status_code", "le")

# The scrape interval is ten seconds; a gap above this threshold indicates a missed scrape.
MAX_SCRAPE_GAP_SECONDS = 15


def _hourly_slices() -> Slicing:
    return fixed_slices(period_number("scraped_at", HOUR))


def counter_increases(samples: DataFrame, metric: str) -> DataFrame:
    """Compute the ``increase`` per series and scrape, flagging counter resets in ``fell``.

    A counter only decreases when its instance restarts from zero, so after a reset the increase is
    the full value. The first sample of a series has an increase of 0. Stale samples are skipped.
    """
    series_samples = (
        samples.filter((col("metric") == metric) & col("sample_value").isNotNull())
        .groupBy(*SERIES_LABELS, "scraped_at")
        .agg(F.max("sample_value").alias("value"))
        .select(struct(*SERIES_LABELS).alias("series"), "scraped_at", "value")
    )
    delta = coalesce(col("value") - col("previous.value"), lit(0.0))
    return with_previous_row(
        series_samples, ["series"], ["scraped_at"], _hourly_slices(), ["value"]
    ).select(
        "series.*",
        "scraped_at",
        when(delta < 0, col("value")).otherwise(delta).alias("increase"),
        (delta < 0).alias("fell"),
    )


def _increase_per_minute(samples: DataFrame, metric: str, *labels: str) -> DataFrame:
    """Sum counter increases by minute and ``labels``.

    A sample covers the preceding interval, so one on a minute boundary counts in the prior minute.
    """
    minute = floor_div(unix_micros("scraped_at") - 1, MINUTE * MICROS).alias("minute")
    increases = counter_increases(samples, metric)
    return increases.groupBy(minute, *labels).agg(F.sum("increase").alias("requests"))


def request_rate(samples: DataFrame) -> DataFrame:
    """Compute requests per second by minute, route and status code across all instances."""
    per_minute = _increase_per_minute(samples, REQUEST_COUNTER, "route", "status_code")
    window_end = period_start(col("minute") + 1, MINUTE).alias("window_end")
    return with_rate(per_minute.select(window_end, "route", "status_code", "requests"))


def windowed_latency(
    samples: DataFrame, quantile: float = 0.95, window_minutes: int = 5
) -> DataFrame:
    """Estimate a latency quantile (``latency_s``) per route and sliding window across instances."""
    bound = col("bound")
    requests = col("requests")
    parsed_bound = col("le").try_cast("double")
    return (
        _increase_per_minute(
            samples.filter(parsed_bound.isNotNull()), LATENCY_COUNTER, "route", "le"
        )
        .withColumn("bound", parsed_bound)
        .withColumn(
            "window_end", window_ends("minute", MINUTE, window_minutes * MINUTE)
        )
        .groupBy("window_end", "route", "bound")
        .agg(F.sum(requests).alias("requests"))
        .groupBy("window_end", "route")
        .agg(
            F.max(when(bound == math.inf, requests)).alias("requests"),
            sort_array(collect_list(bucket(bound, requests))).alias("buckets"),
        )
        .filter(requests > 0)
        .withColumn("latency_s", bucket_quantile(col("buckets"), requests, quantile))
        .drop("buckets")
    )


def last_gauge_values(samples: DataFrame) -> DataFrame:
    """Return the latest value of each gauge per instance, ignoring stale samples."""
    valid_sample = when(
        col("sample_value").isNotNull(), struct("scraped_at", "sample_value")
    )
    return (
        samples.filter(col("metric").isin(*GAUGES))
        .groupBy("instance_id", "metric")
        .agg(F.max(valid_sample).alias("last"))
        .select("instance_id", "metric", "last.sample_value", "last.scraped_at")
    )


def detect_outages(samples: DataFrame) -> DataFrame:
    """Return scrapes that follow a missed scrape or show a request counter reset."""
    scrape_key = ("instance_id", "scraped_at")
    resets = (
        counter_increases(samples, REQUEST_COUNTER)
        .filter("fell")
        .select(*scrape_key, "fell")
    )
    scrapes = (
        samples.select(*scrape_key, lit(False).alias("fell"))
        .unionByName(resets)
        .groupBy(*scrape_key)
        .agg(bool_or("fell").alias("restarted"))
    )
    return (
        with_previous_row(
            materialize(scrapes, "scrapes"),
            ["instance_id"],
            ["scraped_at"],
            _hourly_slices(),
        )
        .select(
            *scrape_key,
            col("previous.scraped_at").alias("previous_at"),
            seconds_between("previous.scraped_at", "scraped_at").alias("gap_s"),
            "restarted",
        )
        .filter(col("restarted") | (col("gap_s") > MAX_SCRAPE_GAP_SECONDS))
    )
