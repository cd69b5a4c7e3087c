"""Boundary tests for the risk rules, with hand-calculated expected scores."""

import math

import pytest

from tests.builders import NOON, at, conformed_payments, payment
from tests.compare import sorted_rows
from tillwatch.functions.risk import Thresholds
from tillwatch.plans.risk.alerts import AlertTable, backfill, risk_alerts


def payments_with_amounts(*amounts: float) -> list[dict]:
    return [{"amount": amount} for amount in amounts]


# Each case: one user's payments, and the expected reason and score for the window starting at noon.
CASES = {
    "amount reached": (payments_with_amounts(8000), "high_amount", 30 + 3 + 5),
    "a cent short": (payments_with_amounts(7999.99), None, None),
    "cents that doubles add up short": (
        payments_with_amounts(7999.4, 0.2, 0.2, 0.2),
        "high_amount",
        30 + 12 + 5,
    ),
    "refund undoes the amount": (payments_with_amounts(8500, -600), None, None),
    "five payments": (
        payments_with_amounts(1, 1, 1, 1, 1),
        "high_transaction_velocity",
        20.01875,
    ),
    "amount and count": (
        payments_with_amounts(*[1600] * 5),
        "high_amount_and_velocity",
        30 + 15 + 5,
    ),
    "three devices": (
        [{"device_fingerprint": device} for device in ("a", "A", "")],
        "device_fanout",
        24.01125,
    ),
    "structuring": (payments_with_amounts(3000, 3000, 3000), "structuring_burst", 100),
    "reportable payment": (
        payments_with_amounts(10000, 1000, 1000),
        "high_amount",
        45 + 9 + 5,
    ),
    "far apart at once": ([{}, {"latitude": 45.1}], "impossible_travel", 100),
    "nearby at once": ([{}, {"latitude": 45.09}], None, None),
    "1332 km/h": ([{}, {"latitude": 45.2, "time": at(1)}], "impossible_travel", 100),
    "666 km/h": ([{}, {"latitude": 45.1, "time": at(1)}], None, None),
    "speed below its rule scores": (
        [{"amount": 7999}, {"latitude": 45.1, "time": at(1)}],
        "high_amount",
        30 + 6 + 5 + 80 * 0.666,
    ),
    "date line": (
        [{"longitude": 179.99}, {"longitude": -179.99}],
        "impossible_travel",
        100,
    ),
    "window end is excluded": (
        [{"amount": 4000}, {"amount": 4000, "time": at(10)}],
        None,
        None,
    ),
}


@pytest.fixture(scope="module")
def noon_alerts(spark):
    inserts = [
        payment(case, **fields) for case, (rows, *_) in CASES.items() for fields in rows
    ]
    alerts_df = risk_alerts(conformed_payments(spark, inserts))
    rows = sorted_rows(alerts_df, "window_start", "user_id", "reason", "risk_score")
    return {
        user: (reason, score) for start, user, reason, score in rows if start == NOON
    }


@pytest.mark.parametrize("case", CASES)
def test_reason_and_score(noon_alerts, case):
    _, reason, score = CASES[case]
    assert noon_alerts.get(case) == (reason and (reason, pytest.approx(score)))


def test_payment_on_minute_boundary_falls_in_ten_windows(spark):
    alerts_df = risk_alerts(conformed_payments(spark, [payment(amount=9000)]))
    assert sorted_rows(alerts_df, "window_start", "window_end") == [
        (at(minute), at(minute + 10)) for minute in range(-9, 1)
    ]


def test_backfill_with_different_thresholds_overwrites_alerts(spark, tmp_path):
    payments_df = conformed_payments(
        spark, [payment("ann", NOON, 9000), payment("bob", at(1440), 100)]
    )
    table = AlertTable(spark, tmp_path)

    backfill(payments_df, table, Thresholds(amount=50))
    assert set(sorted_rows(table.read(), "user_id", "risk_score")) == {
        ("ann", 100),
        ("bob", 68),
    }

    backfill(payments_df, table)
    assert sorted_rows(table.read(), "user_id") == [("ann",)] * 10


@pytest.mark.parametrize(
    "setting", [{"amount": 0}, {"amount": math.nan}, {"count": -1}]
)
def test_thresholds_must_be_positive(setting):
    with pytest.raises(ValueError, match="must be positive"):
        Thresholds(**setting)
