"""Monitoring reports over a snapshot."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.inputs import read_all_payments
from tillwatch.plans.monitoring import api, freshness, ingestion, scrapes
from tillwatch.sources.snapshot import SNAPSHOT_TIME, read_table


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed API requests by method, path and status.

    Duplicate log entries count once. The path is the matched route, falling back to the URL path.
    """
    return api.counts(read_table(spark, data_dir, "api_requests"))


def request_rate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the sliding request rate from the stored log, without the streaming job's state."""
    return api.rates(read_table(spark, data_dir, "api_requests"))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cumulative API latency histogram by method and path.

    Each of the fifteen buckets counts requests with a duration at or below its upper bound.
    """
    return api.build_latency_histogram(read_table(spark, data_dir, "api_requests"))


def latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p95 latency per path over a five-minute window that slides every minute.

    The value is interpolated within a histogram bucket, so it matches the dashboard panel based on
    scraped buckets and is capped at ten seconds.
    """
    latencies = api.windowed_latency(
        read_table(spark, data_dir, "api_requests"), quantile=0.95
    )
    return latencies.withColumnRenamed("latency_s", "p95_s")


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily p50, p95 and p99 latency per route from the raw durations.

    These are more precise than histogram estimates. Each is an observed duration with a relative
    rank error of at most 0.05%.
    """
    return api.daily_percentiles(read_table(spark, data_dir, "api_requests"))


def scraped_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second by route and status from counters that reset on restart.

    Increases are attributed to the minute they were scraped in, without interpolating over missed
    scrapes.
    """
    return scrapes.request_rate(read_table(spark, data_dir, "metric_samples"))


def scraped_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p95 latency per route over five-minute windows from scraped histograms.

    Bucket increases are summed across instances first, since percentiles cannot be averaged.
    """
    latencies = scrapes.windowed_latency(
        read_table(spark, data_dir, "metric_samples"), quantile=0.95
    )
    return latencies.withColumnRenamed("latency_s", "p95_s")


def gauge_last_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each health gauge per instance."""
    return scrapes.last_gauge_values(read_table(spark, data_dir, "metric_samples"))


def scrape_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when each instance was unreachable or restarted.

    A scrape is reported if it came more than 15 seconds after the previous one, or if a request
    counter decreased.
    """
    return scrapes.detect_outages(read_table(spark, data_dir, "metric_samples"))


def health_gauge_series(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME, days: int = 3
) -> DataFrame:
    """Reconstruct the health gauges at ten-second intervals for the ``days`` before ``as_of``.

    Each tick includes only rows stored by that time, matching what a scrape would have observed.
    """
    alerts = read_table(spark, data_dir, "stored_alerts")
    start = as_of - timedelta(days=days)
    return freshness.gauge_series(
        read_all_payments(spark, data_dir), alerts, start, as_of
    )


def freshness_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of the latest stored payment as of each successful throughput request.

    The lag grows when ingestion stalls, and is negative when a producer's clock runs ahead.
    """
    request_log = read_table(spark, data_dir, "api_requests")
    return freshness.lag_at_requests(request_log, read_all_payments(spark, data_dir))


def merchant_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report each merchant's time since its last payment and its longest prior inactivity gap.

    A gap longer than any previous one suggests a broken feed rather than low sales volume.
    """
    return freshness.merchant_inactivity_gaps(read_all_payments(spark, data_dir), as_of)


def ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rows inserted per second for each block of 5000 rows.

    A block's duration runs from the end of the previous block to its own last insert, so outages
    appear as low-throughput blocks.
    """
    return ingestion.block_rates(read_table(spark, data_dir, "payments"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late payments that streaming scoring would drop, per arrival hour.

    Compares watermark delays of 1, 5, 10, 30 and 60 minutes. A longer delay drops less data but
    increases the latency of every alert.
    """
    return ingestion.missed_windows_by_delay(read_all_payments(spark, data_dir))


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, merchants and devices with at least 1% of all rows, using bounded memory.

    These are the hot keys that overload a log partition. Their counts are exact.
    """
    return ingestion.heavy_hitters(read_table(spark, data_dir, "payments"))
