"""Test the payment wire format against a non-vectorized reference encoder.

The corrupted messages are synthetic test data.
"""

from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import awkward
from tests.builders import (
    REGISTRY,
    avro_value,
    make_df,
    framed,
    message,
    payment,
    schema_rows,
)
from tests.compare import sorted_rows
from tillwatch.schemas import MESSAGE, PAYMENT, PAYMENT_AVRO_FILE
from tillwatch.sources import avro
from tillwatch.sources.payment_messages import (
    decode_payments,
    encode_payments,
    load_registry,
    parse_payment_fields,
)

FIELDS = {"text": "string", "number": "long", "real": "double", "tail": "string"}
RECORDS = st.lists(
    st.tuples(
        st.text(),
        st.integers(-(2**63), 2**63 - 1),
        st.floats(allow_nan=False),
        st.text(),
    ),
    min_size=1,
)
DETERMINISTIC_SETTINGS = settings(database=None, deadline=None, derandomize=True)


def body(values: tuple) -> bytes:
    return b"".join(map(avro_value, values, FIELDS.values()))


@DETERMINISTIC_SETTINGS
@given(RECORDS)
def test_records_match_reference_encoding_and_round_trip(records):
    bodies = avro.encode(
        [pa.array(column) for column in zip(*records)], list(FIELDS.values())
    )
    assert bodies.to_pylist() == list(map(body, records))

    columns, is_valid = avro.decode(bodies, FIELDS)
    assert is_valid.all()
    assert list(zip(*(column.to_pylist() for column in columns.values()))) == records


@DETERMINISTIC_SETTINGS
@given(RECORDS)
def test_rejects_truncated_and_padded_records_without_affecting_valid_records(records):
    valid_body = body(records[0])
    corrupt_bodies = [valid_body[:length] for length in range(len(valid_body))] + [
        valid_body + b"\x00"
    ]
    mixed_bodies = [
        value for corrupt_body in corrupt_bodies for value in (valid_body, corrupt_body)
    ]
    _, is_valid = avro.decode(pa.array(mixed_bodies), FIELDS)
    assert is_valid.tolist() == [True, False] * len(corrupt_bodies)


@DETERMINISTIC_SETTINGS
@given(st.lists(st.binary(max_size=4) | st.text().map(str.encode)))
def test_only_valid_utf8_is_accepted(byte_strings):
    byte_strings += [b"\xed\xa0\x80", b"\xc0\x80", b"\xf4\x90\x80\x80"]
    bodies = pa.array([avro_value(raw, "string") for raw in byte_strings])
    _, is_valid = avro.decode(bodies, {"text": "string"})
    assert is_valid.tolist() == [
        raw.decode(errors="ignore").encode() == raw for raw in byte_strings
    ]


def test_decode_reports_error_cause_for_each_malformed_message(spark):
    valid_frame = framed(payment())
    expected_causes = {
        valid_frame: None,
        None: "no_value",
        valid_frame[:4]: "bad_frame",
        b"\x01" + valid_frame[1:]: "bad_frame",
        b"\x00\x00\x00\x00\x63" + valid_frame[5:]: "unknown_schema",
        valid_frame[:5]: "bad_body",
        valid_frame + b" ": "bad_body",
        framed(payment(user=b"\xff")): "bad_body",
        framed(payment(timestamp_ms=2**62)): "bad_body",
    }
    decoded_df = decode_payments(
        make_df(spark, map(message, expected_causes), MESSAGE), REGISTRY
    )
    assert dict(sorted_rows(decoded_df.select("msg_value", "cause"))) == expected_causes


def test_packaged_avro_schema_matches_spark_schema():
    fields = parse_payment_fields(PAYMENT_AVRO_FILE.read_text(encoding="utf-8"))
    assert list(fields.items()) == [
        (field.name, field.dataType.typeName()) for field in PAYMENT
    ]


def test_registry_rejects_non_payment_schema(spark):
    assert load_registry(make_df(spark, schema_rows(), "payload_schemas")) == REGISTRY
    with pytest.raises(ValueError, match="transaction_id"):
        parse_payment_fields('{"fields": [{"name": "transaction_id", "type": "long"}]}')


def test_registry_skips_only_invalid_schema_versions(spark, caplog):
    invalid_schemas = [
        '{"fields": [{"name": "a", "type": ["null", "long"]}]}',
        "{}",
        "[1]",
        "{",
        None,
    ]
    rows = [
        {"schema_id": 100 + n, "schema_json": schema_json}
        for n, schema_json in enumerate(invalid_schemas)
    ]
    assert (
        load_registry(make_df(spark, rows + schema_rows(), "payload_schemas"))
        == REGISTRY
    )
    assert "schema 100 cannot be used" in caplog.text


def test_schema_id_must_fit_in_four_bytes(spark):
    with pytest.raises(ValueError, match="four bytes"):
        encode_payments(
            make_df(spark, [], "payments"), schema_rows()[0]["schema_json"], 2**32
        )


def test_published_payments_preserve_payloads_and_per_user_order(results):
    published_rows = sorted_rows(results("publish_payments", "awkward"))
    assert [row[:3] for row in published_rows] == sorted(
        (row["insert_seq"], row["user_id"], framed(row).hex())
        for row in awkward.tables()["payments"]
    )
    positions_by_user = defaultdict(list)
    for _, user, _, partition, offset in published_rows:
        positions_by_user[user].append((partition, offset))
    assert len({row[3:] for row in published_rows}) == len(published_rows)
    assert all(
        positions == sorted(positions) and positions[0][0] == positions[-1][0]
        for positions in positions_by_user.values()
    )
    used_partitions = {positions[0][0] for positions in positions_by_user.values()}
    assert used_partitions <= set(range(12)) and len(used_partitions) > 8
