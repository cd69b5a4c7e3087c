"""Tests for the alert wire format. The corrupted messages are synthetic test data."""

import json

import pytest

from tests import awkward
from tests.builders import alert, alert_json, make_df, message
from tests.compare import sorted_rows
from tillwatch.schemas import ALERT, MESSAGE
from tillwatch.sources.alert_messages import decode_alerts

SAMPLE_ALERT = alert('a "quoted" \\ user\n\U0001f30a')
SAMPLE_ALERT_JSON = alert_json(SAMPLE_ALERT)

# Equivalent serializations of the same alert.
VALID_MESSAGES = {
    "plain": SAMPLE_ALERT_JSON,
    "reordered and spaced": json.dumps(
        json.loads(SAMPLE_ALERT_JSON), indent=2, sort_keys=True
    ).encode(),
    "unescaped": b" %b\n"
    % json.dumps(json.loads(SAMPLE_ALERT_JSON), ensure_ascii=False).encode(),
    "extra fields": alert_json(SAMPLE_ALERT, trace={"reason": [1]}, Reason=2, seal="x"),
    "whole number for a score": alert_json(SAMPLE_ALERT, risk_score=50),
    "offset": alert_json(SAMPLE_ALERT, window_start="2026-03-03T17:30:00+05:30"),
    "short offset": alert_json(SAMPLE_ALERT, window_start="2026-03-03T09:00:00-0300"),
    "fraction": alert_json(SAMPLE_ALERT, window_start="2026-03-03T12:00:00.999999999Z"),
    "comma": alert_json(SAMPLE_ALERT, window_start="2026-03-03T12:00:00,5Z"),
    "no seconds": alert_json(SAMPLE_ALERT, window_start="2026-03-03T13:00+01:00"),
    "basic form": alert_json(SAMPLE_ALERT, window_start="20260303T120000Z"),
    "basic form with an offset": alert_json(
        SAMPLE_ALERT, window_start="20260303T173000.25+0530"
    ),
    "basic form without seconds": alert_json(
        SAMPLE_ALERT, window_start="20260303T1100-01"
    ),
}

INVALID_MESSAGES = {
    "null": (None, "no_value"),
    "empty": (b"", "not_an_object"),
    "text": (b"all is well", "not_an_object"),
    "JSON null": (b"null", "not_an_object"),
    "cut": (SAMPLE_ALERT_JSON[:-1], "not_an_object"),
    "trailing text": (SAMPLE_ALERT_JSON + b" x", "not_an_object"),
    "trailing bracket": (SAMPLE_ALERT_JSON + b"]", "not_an_object"),
    "two objects": (SAMPLE_ALERT_JSON + b"," + SAMPLE_ALERT_JSON, "not_an_object"),
    "in an array": (b"[%b]" % SAMPLE_ALERT_JSON, "not_an_object"),
    "single quotes": (alert_json(alert()).replace(b'"', b"'"), "not_an_object"),
    "invalid UTF-8": (SAMPLE_ALERT_JSON.replace(b"quoted", b"\xff"), "not_an_object"),
    "bare NaN": (alert_json(SAMPLE_ALERT, risk_score=float("nan")), "not_an_object"),
    "name in other case": (
        SAMPLE_ALERT_JSON.replace(b"reason", b"Reason"),
        "bad_field",
    ),
    "null field": (alert_json(SAMPLE_ALERT, reason=None), "bad_field"),
    "number for a string": (alert_json(SAMPLE_ALERT, user_id=17), "bad_field"),
    "object for a string": (alert_json(SAMPLE_ALERT, reason={"a": "b"}), "bad_field"),
    "string for a number": (alert_json(SAMPLE_ALERT, risk_score="50"), "bad_field"),
    "quoted NaN": (alert_json(SAMPLE_ALERT, risk_score="NaN"), "bad_field"),
    "negative count": (alert_json(SAMPLE_ALERT, transaction_count_60s=-1), "bad_field"),
    "fractional count": (
        alert_json(SAMPLE_ALERT, distinct_devices_60s=1.5),
        "bad_field",
    ),
    "boolean count": (alert_json(SAMPLE_ALERT, distinct_devices_60s=True), "bad_field"),
    "number for a time": (alert_json(SAMPLE_ALERT, window_end=1772539800), "bad_field"),
    "time without zone": (
        alert_json(SAMPLE_ALERT, window_end="2026-03-03T12:10:00"),
        "bad_field",
    ),
    "impossible date": (
        alert_json(SAMPLE_ALERT, window_end="2026-02-30T12:10:00Z"),
        "bad_field",
    ),
}


def nine_fields(row: dict) -> tuple:
    return tuple(row[name] for name in ALERT.names)


@pytest.fixture(scope="module")
def decoded(spark):
    values = [
        *VALID_MESSAGES.values(),
        *(value for value, _ in INVALID_MESSAGES.values()),
    ]
    decoded_df = decode_alerts(make_df(spark, map(message, values), MESSAGE))
    return {
        row[0]: row[1:]
        for row in sorted_rows(decoded_df.select("msg_value", "cause", "alert.*"))
    }


@pytest.mark.parametrize("case", VALID_MESSAGES)
def test_decodes_valid_message(decoded, case):
    assert decoded[VALID_MESSAGES[case]] == (None, *nine_fields(SAMPLE_ALERT))


@pytest.mark.parametrize("case", INVALID_MESSAGES)
def test_rejects_invalid_message(decoded, case):
    value, cause = INVALID_MESSAGES[case]
    assert decoded[value][0] == cause


@pytest.mark.parametrize("query", ["decode_alert_messages", "alert_ingest_stream"])
def test_every_message_is_decoded_or_rejected(results, query):
    tables = awkward.tables()
    decoded_rows = sorted_rows(results(query, "awkward"), *ALERT.names)
    assert sorted(decoded_rows) == sorted(
        map(nine_fields, tables["stored_alerts"][::5])
    )
    rejects = results("alert_message_rejects", "awkward")
    assert len(decoded_rows) + rejects.num_rows == len(tables["alert_topic"])


def test_republished_alerts_round_trip(results):
    def parse_fields(payload: str | bytes) -> list[tuple]:
        return list(json.loads(payload).items())

    published = sorted_rows(results("republish_alerts", "awkward"))
    assert not any("\n" in value for *_, value in published)
    assert sorted(
        (*header, parse_fields(value)) for *header, value in published
    ) == sorted(
        (
            row["user_id"],
            row["window_start"],
            row["calculated_at"],
            parse_fields(alert_json(row)),
        )
        for row in awkward.tables()["stored_alerts"]
    )
