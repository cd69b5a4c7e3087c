"""Builders for small test inputs. All users, payments and messages are synthetic."""

import json
import struct
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.plans.ledger.payments import conform
from tillwatch.schemas import ALERT, INPUT_TABLES, PAYMENT, PAYMENT_DEFAULTS

EPOCH = datetime(1970, 1, 1)
NOON = datetime(2026, 3, 3, 12)
AS_OF = datetime(2026, 3, 5)

_FIELDS = {field.name: field.dataType.typeName() for field in PAYMENT}

# Schema versions: an old one without the optional fields, the current one, and one with new fields.
REGISTRY = {
    7: {
        name: avro_type
        for name, avro_type in _FIELDS.items()
        if name not in PAYMENT_DEFAULTS
    },
    12: _FIELDS,
    2**31
    + 5: {"attempt": "long", **dict(reversed(_FIELDS.items())), "channel": "string"},
}

_sequence_counter = count(1)


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the UTC timestamp at the given offset from :data:`NOON`."""
    return NOON + timedelta(minutes=minutes, seconds=seconds)


def payment(
    user: str = "ann", time: datetime = NOON, amount: float = 1.0, **fields
) -> dict:
    """Build an insert record for a new payment, with a monotonically increasing ``insert_seq``."""
    sequence_number = next(_sequence_counter)
    return {
        "insert_seq": 7 * sequence_number,
        "transaction_id": f"t{sequence_number}",
        "user_id": user,
        "amount": float(amount),
        "currency": "EUR",
        "merchant_id": "bakery",
        "location": "Lyon",
        "latitude": 45.0,
        "longitude": 5.0,
        "device_fingerprint": f"phone of {user}",
        "timestamp_ms": (time - EPOCH) // timedelta(milliseconds=1),
        "inserted_at": time + timedelta(seconds=1),
    } | fields


def again(earlier: dict, **changes) -> dict:
    """Copy a payment's insert record with a higher ``insert_seq`` and any field overrides."""
    return earlier | {"insert_seq": 7 * next(_sequence_counter)} | changes


def alert(
    user: str = "ann", start: datetime = NOON, score: float = 50.0, **fields
) -> dict:
    """Build a row for the alert table."""
    return {
        "user_id": user,
        "window_start": start,
        "window_end": start + timedelta(minutes=10),
        "total_amount_60s": 8100.25,
        "transaction_count_60s": 2,
        "distinct_devices_60s": 1,
        "geo_spread_km": 0.1,
        "risk_score": float(score),
        "reason": "high_amount",
        "calculated_at": start + timedelta(minutes=20),
    } | fields


def merchant_partial(
    merchant: str, hour: datetime, amount: float = 1.0, payments: int = 1
) -> dict:
    """Build a partial aggregate row for the merchant rollup."""
    return {
        "merchant_id": merchant,
        "hour_start": hour,
        "total_amount": float(amount),
        "transaction_count": payments,
    }


def message(value: bytes | None, **fields) -> dict:
    """Build a topic message with a monotonically increasing offset and log time."""
    offset = next(_sequence_counter)
    return {
        "log_time": NOON + timedelta(milliseconds=offset),
        "log_partition": offset % 3,
        "log_offset": offset,
        "msg_key": b"key",
        "msg_value": value,
    } | fields


def avro_value(value: object, kind: str) -> bytes:
    """Encode one value as Avro binary. This reference encoder favors clarity over speed."""
    if kind == "double":
        return struct.pack("<d", value)
    if kind == "string":
        raw = value if isinstance(value, bytes) else value.encode()
        return avro_value(len(raw), "long") + raw
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    varint_bytes = []
    while zigzag >= 128:
        varint_bytes.append(128 + zigzag % 128)
        zigzag //= 128
    return bytes([*varint_bytes, zigzag])


def framed(row: dict, schema_id: int = 12) -> bytes:
    """Serialize a payment in the Confluent wire format: magic byte, schema ID and Avro body."""
    non_null = {name: value for name, value in row.items() if value is not None}
    values = {"attempt": -3, "channel": "web", **PAYMENT_DEFAULTS, **non_null}
    body = b"".join(
        avro_value(values[name], avro_type)
        for name, avro_type in REGISTRY[schema_id].items()
    )
    return b"\x00" + schema_id.to_bytes(4, "big") + body


def alert_json(row: dict, **changes) -> bytes:
    """Serialize an alert as a JSON message value."""
    fields = {name: row[name] for name in ALERT.names} | changes
    return json.dumps(fields, default=lambda time: f"{time.isoformat()}.000Z").encode()


def schema_rows() -> list[dict]:
    """Return the schemas in :data:`REGISTRY` as table rows."""
    return [
        {
            "schema_id": schema_id,
            "schema_json": json.dumps(
                {
                    "fields": [
                        {"name": name, "type": avro_type}
                        for name, avro_type in fields.items()
                    ]
                }
            ),
        }
        for schema_id, fields in REGISTRY.items()
    ]


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows and a schema or input table name. Timestamps are UTC."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def conformed_payments(spark: SparkSession, inserts: Iterable[dict]) -> DataFrame:
    """Create a payments DataFrame with defaults applied and event time added."""
    return conform(make_df(spark, inserts, "payments"))


def add_file(snapshot_dir: Path, table: str, rows: Sequence[dict]) -> None:
    """Append one Parquet file to a table in the snapshot directory."""
    table_dir = snapshot_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(_to_arrow_table(rows, table), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(
        table_dir / f"part-{next(_sequence_counter):06d}.parquet"
    )


def split_rows(rows: Sequence[dict], num_chunks: int = 3) -> list[Sequence[dict]]:
    """Split rows into consecutive chunks of roughly equal size."""
    bounds = [len(rows) * i // num_chunks for i in range(num_chunks + 1)]
    return [rows[start:end] for start, end in zip(bounds, bounds[1:])]


def _to_arrow_table(rows: Iterable[dict], schema: StructType | str) -> pa.Table:
    spark_schema = INPUT_TABLES[schema] if isinstance(schema, str) else schema
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
