"""A small snapshot in which nearly every row is an edge case.

All data is synthetic, including the malformed IDs and corrupted messages.
"""

from datetime import datetime, timedelta
from functools import cache
from random import Random

from tests.builders import (
    AS_OF,
    EPOCH,
    NOON,
    REGISTRY,
    again,
    alert,
    alert_json,
    framed,
    message,
    merchant_partial,
    payment,
    schema_rows,
)
from tillwatch.functions.histograms import LATENCY_BOUNDS
from tillwatch.plans.monitoring.scrapes import GAUGES
from tillwatch.schemas import AUDIT_ROW

# The last two sort one way by code point and the other way in UTF-16.
EDGE_CASE_IDS = [
    "",
    "ANN",
    "ann ",
    "ann\n",
    "x" * 80,
    "x" * 81,
    "o'neil\"\\",
    "～",
    "\U0001f30a",
]
USERS = ["busy"] * 8 + ["ann", "bob", "cy", "dee", "eve"] + EDGE_CASE_IDS
MERCHANTS = ["mall"] * 5 + ["bakery", "kiosk"] + EDGE_CASE_IDS[:4]

# Event times cluster around minute, hour and day boundaries, and around the as-of time.
TIME_BOUNDARIES = [
    datetime(2026, 3, 2),
    NOON,
    datetime(2026, 3, 4),
    AS_OF - timedelta(hours=1),
    AS_OF,
]


def _random_time(rng: Random) -> datetime:
    seconds = rng.choice([0, 0, -0.001, 0.999, 1, 59, rng.randrange(60)])
    return rng.choice(TIME_BOUNDARIES) + timedelta(
        minutes=rng.randint(-12, 12), seconds=seconds
    )


def _payments(rng: Random) -> list[dict]:
    amounts = [
        0,
        -40.1,
        0.1,
        0.2,
        19.99,
        2999.99,
        3000,
        3000.01,
        7999.99,
        8000,
        9999.99,
        10000,
    ]
    rows = [
        payment(
            rng.choice(USERS),
            _random_time(rng),
            rng.choice(amounts),
            currency=rng.choice(["EUR", "USD", "usd", "", None]),
            merchant_id=rng.choice(MERCHANTS),
            location=rng.choice(["Lyon", "", "Zürich 🌊", "long " * 600]),
            latitude=rng.choice([45.0] * 8 + [45.05, 45.2, None]),
            longitude=rng.choice([5.0] * 12 + [179.9, -179.9, None]),
            device_fingerprint=rng.choice(
                ["a", "a", "A", "", f"d{rng.randrange(300)}"]
            ),
        )
        for _ in range(400)
    ]
    rows += [
        payment("clock", EPOCH + timedelta(seconds=n), 3500)
        for n in (0, 1, 61, 1_772_000)
    ]
    rows += [
        payment("split", NOON + timedelta(seconds=n), 3000)
        for n in (0, 300, 599, 600, 601)
    ]
    rows += [
        payment(
            f"link{(user * 7) % 23}",
            _random_time(rng),
            device_fingerprint=f"shared{device}",
        )
        for user in range(23)
        for device in (user, user + 1)
    ]
    for original in rng.choices(rows, k=150):
        second_start_ms = original["timestamp_ms"] // 1000 * 1000
        changes = [
            {},
            {},
            {"amount": -original["amount"] or 1.0},
            {"merchant_id": "elsewhere"},
            {"device_fingerprint": "replaced", "latitude": -30.0},
            {"currency": None},
            {"timestamp_ms": second_start_ms + 500},
            {"timestamp_ms": second_start_ms + 1000},
            {"user_id": "bob"},
        ]
        delay = timedelta(seconds=rng.choice([0, 0.000001, 5, 4000]))
        inserted_at = original["inserted_at"] + delay
        rows.append(again(original, inserted_at=inserted_at, **rng.choice(changes)))
    return rows + [again(rows[0], amount=float(i // 3)) for i in range(120)]


def _payment_topic(rng: Random, payments: list[dict]) -> list[dict]:
    new_payments = [
        payment(rng.choice(USERS), _random_time(rng), 4500) for _ in range(60)
    ]
    published = rng.choices(payments, k=300) + new_payments
    values = [framed(row, rng.choice(list(REGISTRY))) for row in published]
    valid = framed(payment())
    values += [
        None,
        b"",
        b"\x00\x00\x00",
        valid[:5],
        valid[:-1],
        valid + b"\x00",
        b"plain text",
    ]
    values += [
        b"\x01" + valid[1:],
        b"\x00\xff\xff\xff\xff" + valid[5:],
        valid[:5] + b"\x01",
    ]
    values += [
        framed(payment(location=b"\xc3\x28")),
        valid[:5] + b"\xff" * 11 + valid[5:],
    ]
    rng.shuffle(values)
    keys = [None, b"", b"busy", b"busy", b"\xff"]
    return [
        message(value, msg_key=rng.choice(keys), log_time=rng.choice(TIME_BOUNDARIES))
        for value in values
    ]


def _stored_alerts(rng: Random) -> list[dict]:
    rows = []
    for _ in range(400):
        start = rng.choice(TIME_BOUNDARIES) + timedelta(minutes=rng.randint(-45, 15))
        delay = timedelta(seconds=rng.choice([540, 600, 1200, 1200, 1201, 3600]))
        rows.append(
            alert(
                rng.choice([*USERS, "only-alerted"]),
                start,
                rng.choice([100, 100, 38, 20.5, -1]),
                reason=rng.choice(
                    ["high_amount", "device_fanout", "Device_fanout", ""]
                ),
                geo_spread_km=rng.choice([0.0, 1e-7, 1 / 3, 1.5e22]),
                calculated_at=start + delay,
            )
        )
    return rows + rng.choices(rows, k=40)


def _alert_topic(alerts: list[dict]) -> list[dict]:
    valid = alert_json(alert())
    malformed = [
        None,
        b"",
        valid[:-1],
        valid + b"}",
        alert_json(alert(), risk_score="high"),
    ]
    return [message(value) for value in [*map(alert_json, alerts[::5]), *malformed]]


def _merchant_partials(rng: Random) -> list[dict]:
    rows = [
        merchant_partial(
            rng.choice(MERCHANTS),
            AS_OF - timedelta(hours=rng.randint(1, 240)),
            rng.choice([0.1, 0.2, -0.3, 1e9 + 0.01]),
            rng.randint(1, 9),
        )
        for _ in range(900)
    ]
    return rows + rows[:30]


def _archive_rows(rng: Random, payments: list[dict]) -> list[dict]:
    rows = []
    for name, missing in {
        "new": (),
        "old": ("currency", "latitude"),
        "../odd name": (),
    }.items():
        for row in rng.choices(payments, k=200):
            full_row = row | {
                "event_time": EPOCH + timedelta(seconds=row["timestamp_ms"] // 1000)
            }
            columns = [
                c for c in AUDIT_ROW.names if c not in missing and rng.random() > 0.05
            ]
            rows.append(
                {"archive_name": name}
                | {column: full_row[column] for column in columns}
            )
    return rows


def _lookups(rng: Random) -> list[dict]:
    kinds = ["merchant_stats", "risk_scores", "user_history"] * 3 + [
        "Risk_scores",
        "",
        None,
    ]
    limits = [None, None, -1, 0, 1, 100, 101, 168, 169, 2**40]
    return [
        {
            "lookup_id": lookup_id,
            "kind": rng.choice(kinds),
            "subject_id": rng.choice(
                [*USERS, *MERCHANTS, "stranger", "' OR 1=1 --", None]
            ),
            "row_limit": rng.choice(limits),
        }
        for lookup_id in range(300)
    ]


def _api_requests(rng: Random) -> list[dict]:
    rows = [
        {
            "request_id": request_id,
            "requested_at": _random_time(rng) if request_id else EPOCH,
            "http_method": rng.choice(["GET", "GET", "get", "POST"]),
            "url_path": rng.choice(["/v2/throughput", "/unknown", ""]),
            "route": rng.choice(
                ["/v2/throughput", "/v2/throughput", "/users/{id}", "", None]
            ),
            "status_code": rng.choice([200, 200, 200, 503, None]),
            "duration_s": rng.choice([*LATENCY_BOUNDS[:-1], 0.0, 0.3, 10.5, None]),
        }
        for request_id in range(400)
    ]
    return rows + rng.choices(rows, k=60)


def _metric_samples(rng: Random) -> list[dict]:
    series = [{"metric": gauge} for gauge in GAUGES]
    for route in ("/a", None):
        labels = {"route": route, "http_method": "GET"}
        series += [
            labels | {"metric": "requests_total", "status_code": n} for n in (200, None)
        ]
        bounds = ("0.1", "2.5", "10", "+Inf", None)
        series += [
            labels | {"metric": "request_seconds_bucket", "le": le} for le in bounds
        ]
    rows = []
    for instance in ("one", "two", ""):
        scraped_at = AS_OF - timedelta(hours=3, minutes=2)
        counter = 0
        for _ in range(30):
            scraped_at += timedelta(
                seconds=rng.choice([10] * 9 + [15, 15.000001, 4.999999, 3700])
            )
            counter = counter + 1 if rng.random() > 0.1 else 1
            for index, labels in enumerate(series):
                scrape = labels | {"instance_id": instance, "scraped_at": scraped_at}
                values = rng.choice(
                    [[counter * index]] * 8 + [[], [None], [counter * index, 0]]
                )
                rows += [scrape | {"sample_value": value} for value in values]
    return rows + [{"instance_id": "stale", "metric": GAUGES[0], "scraped_at": AS_OF}]


def _fraud_labels(rng: Random, payments: list[dict]) -> list[dict]:
    ids = [row["transaction_id"] for row in payments[:400:2]] + ["no-such-payment"]
    labels = [
        (
            rng.choice(ids),
            rng.choice([True, False, False, None]),
            rng.choice(TIME_BOUNDARIES[3:]),
        )
        for _ in range(400)
    ]
    chain_ends = [
        row for row in payments if row["device_fingerprint"] in ("shared0", "shared23")
    ]
    labels += [(row["transaction_id"], True, AS_OF) for row in chain_ends]
    return [
        dict(zip(["transaction_id", "is_fraud", "labeled_at"], label))
        for label in labels
    ]


@cache
def tables() -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    rng = Random(11)
    payments = _payments(rng)
    alerts = _stored_alerts(rng)
    return {
        "payments": payments,
        "payment_topic": _payment_topic(rng, payments),
        "payload_schemas": schema_rows(),
        "alert_topic": _alert_topic(alerts),
        "stored_alerts": alerts,
        "merchant_partials": _merchant_partials(rng),
        "archive_rows": _archive_rows(rng, payments),
        "lookups": _lookups(rng),
        "api_requests": _api_requests(rng),
        "metric_samples": _metric_samples(rng),
        "fraud_labels": _fraud_labels(rng, payments),
    }
