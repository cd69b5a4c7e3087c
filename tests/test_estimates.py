"""Test that approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.compare import sorted_rows, sql_result
from tillwatch.definitions import sql_for
from tillwatch.plans.monitoring.ingestion import KEY_FIELDS
from tillwatch.plans.risk.windows import sketched_device_runs

both_snapshots = pytest.mark.parametrize("snapshot", ["awkward", "typical"])


def assert_near_rank(
    sorted_values: list, estimate: float, quantile: float, relative_error: float
) -> None:
    rank = len(sorted_values) * quantile
    tolerance = 1 + len(sorted_values) * relative_error
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    assert (
        lower_rank < upper_rank
        and lower_rank <= rank + tolerance
        and upper_rank >= rank - tolerance
    )


@both_snapshots
def test_device_counts_are_exact_at_low_cardinality(results, snapshots, snapshot):
    exact_sql = f"""
        WITH scored AS ({sql_for("conformed_payments")})
        SELECT user_id, window_start, transaction_count, distinct_devices
        FROM ({sql_for("sliding_measures")})
    """
    expected = sorted_rows(sql_result(exact_sql, snapshots[snapshot]))
    assert sorted_rows(results("approx_window_devices", snapshot)) == expected


def test_high_cardinality_device_estimates_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    payments_df = spark.range(200_000).selectExpr(
        "string(id % 20) AS user_id",
        "string(id) AS device_fingerprint",
        "timestamp_seconds(id % 599) AS event_time",
    )

    def estimate_device_counts(df) -> list[tuple]:
        full_window_df = sketched_device_runs(df).filter(col("first_start") == 0)
        return sorted_rows(full_window_df.select("user_id", "distinct_devices"))

    baseline = estimate_device_counts(payments_df)
    assert [device_count for _, device_count in baseline] == pytest.approx(
        [10_000] * 20, rel=0.15
    )
    assert (
        estimate_device_counts(
            payments_df.union(payments_df.filter("id % 7 = 0")).repartition(5)
        )
        == baseline
    )


@both_snapshots
def test_merchant_reach(results, snapshots, snapshot):
    exact_sql = f"""
        SELECT merchant_id, period, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest([event_time::DATE::VARCHAR, 'all']) AS period
              FROM ({sql_for("conformed_payments")}))
        GROUP BY ALL
    """
    expected = sorted_rows(sql_result(exact_sql, snapshots[snapshot]))
    assert sorted_rows(results("approx_merchant_reach", snapshot)) == [
        (*exact_values, pytest.approx(user_count, rel=0.06, abs=1))
        for *exact_values, user_count in expected
    ]


@both_snapshots
def test_threshold_quantiles(results, snapshots, snapshot):
    measures_sql = f"""
        SELECT total_amount AS amount, transaction_count AS count, distinct_devices AS devices
        FROM ({sql_for("current_windows")})
    """
    exact = sql_result(measures_sql, snapshots[snapshot])
    sorted_values = {name: exact[name].sort().to_numpy() for name in exact.column_names}
    rows = sorted_rows(results("approx_threshold_quantiles", snapshot))
    assert len({row[:2] for row in rows}) == 12
    for measure, per_mille, window_count, estimate in rows:
        assert window_count == exact.num_rows
        assert_near_rank(sorted_values[measure], estimate, per_mille / 1000, 0.0005)


@both_snapshots
def test_latency_quantiles(results, snapshots, snapshot):
    durations_sql = f"""
        SELECT requested_at::DATE, route, list(duration_s ORDER BY duration_s)
        FROM ({sql_for("completed_requests")})
        GROUP BY ALL
    """
    durations = {
        row[:2]: row[2]
        for row in sorted_rows(sql_result(durations_sql, snapshots[snapshot]))
    }
    rows = sorted_rows(results("approx_latency_quantiles", snapshot))
    assert len({row[:3] for row in rows}) == 3 * len(durations)
    for day, route, percentile, request_count, estimate in rows:
        assert request_count == len(durations[day, route])
        assert_near_rank(durations[day, route], estimate, percentile / 100, 0.005)


@both_snapshots
def test_heavy_hitters_match_values_with_at_least_one_percent_of_rows(
    results, snapshots, snapshot
):
    payments = sql_result("FROM payments", snapshots[snapshot])
    assert sorted_rows(results("heavy_hitter_keys", snapshot)) == sorted(
        (field, value, row_count)
        for field in KEY_FIELDS
        for value, row_count in Counter(payments[field].to_pylist()).items()
        if 100 * row_count >= payments.num_rows
    )
