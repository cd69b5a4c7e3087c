"""Explicit schemas for records and input tables. Schema inference is never used."""

from pathlib import Path

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def record(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


PAYMENT = record(
    transaction_id=STRING,
    user_id=STRING,
    amount=DOUBLE,
    currency=STRING,
    merchant_id=STRING,
    location=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    device_fingerprint=STRING,
    timestamp_ms=LONG,
)
PAYMENT_AVRO_FILE = Path(__file__).with_name("payment.avsc")

# Default values for missing payment fields.
PAYMENT_DEFAULTS = {"currency": "USD", "latitude": 0.0, "longitude": 0.0}

# Deduplication key: rows that match on these columns are versions of the same payment.
PAYMENT_KEY = ("user_id", "event_time", "transaction_id")

# Alert log consumers depend on the "_60s" column names, but the values cover the whole window.
ALERT = record(
    user_id=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    total_amount_60s=DOUBLE,
    transaction_count_60s=LONG,
    distinct_devices_60s=LONG,
    geo_spread_km=DOUBLE,
    risk_score=DOUBLE,
    reason=STRING,
)
STORED_ALERT = record(ALERT, calculated_at=TIMESTAMP)

# Sort key for alert recency: the time it was stored, then the other columns as tiebreakers.
ALERT_RECENCY = ("calculated_at", *ALERT.names[1:])

# Field order matters: it defines the sort order of messages.
LOG_POSITION = record(log_time=TIMESTAMP, log_partition=LONG, log_offset=LONG)
MESSAGE = record(LOG_POSITION, msg_key=BINARY, msg_value=BINARY)

MERCHANT_HOUR = record(
    merchant_id=STRING,
    hour_start=TIMESTAMP,
    total_amount=DOUBLE,
    transaction_count=LONG,
)

AUDIT_ROW = record(
    user_id=STRING,
    merchant_id=STRING,
    amount=DOUBLE,
    currency=STRING,
    location=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    event_time=TIMESTAMP,
)

INPUT_TABLES = {
    "payments": record(PAYMENT, insert_seq=LONG, inserted_at=TIMESTAMP),
    "payment_topic": MESSAGE,
    "payload_schemas": record(schema_id=LONG, schema_json=STRING),
    "alert_topic": MESSAGE,
    "stored_alerts": STORED_ALERT,
    "merchant_partials": MERCHANT_HOUR,
    "archive_rows": record(AUDIT_ROW, archive_name=STRING),
    "lookups": record(lookup_id=LONG, kind=STRING, subject_id=STRING, row_limit=LONG),
    "api_requests": record(
        request_id=LONG,
        requested_at=TIMESTAMP,
        http_method=STRING,
        url_path=STRING,
        route=STRING,
        status_code=INT,
        duration_s=DOUBLE,
    ),
    "metric_samples": record(
        scraped_at=TIMESTAMP,
        instance_id=STRING,
        metric=STRING,
        http_method=STRING,
        route=STRING,
        status_code=INT,
        le=STRING,
        sample_value=DOUBLE,
    ),
    "fraud_labels": record(
        transaction_id=STRING, is_fraud=BOOLEAN, labeled_at=TIMESTAMP
    ),
}
