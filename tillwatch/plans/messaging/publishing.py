"""Republish stored records to a message log for a replay or a new consumer."""

from pathlib import Path

from pyspark.sql import DataFrame

from tillwatch.schemas import PAYMENT_AVRO_FILE
from tillwatch.sources.alert_messages import encode_alerts
from tillwatch.sources.loads import Load
from tillwatch.sources.logs import MessageLog
from tillwatch.sources.payment_messages import encode_payments

# Schema registry id of the packaged payment schema.
CURRENT_SCHEMA_ID = 12


def send_payments(
    inserts: DataFrame,
    log: MessageLog,
    load: Load,
    schema_file: str | Path = PAYMENT_AVRO_FILE,
    schema_id: int = CURRENT_SCHEMA_ID,
) -> None:
    """Publish every row, partitioning by user and preserving each user's insertion order."""
    schema_json = Path(schema_file).read_text(encoding="utf-8")
    messages = encode_payments(inserts, schema_json, schema_id, "insert_seq")
    log.append(messages, load, sequence="insert_seq")


def publish_alerts(alerts: DataFrame, log: MessageLog, load: Load) -> None:
    """Publish every stored alert keyed by user, with headers that identify its source row."""
    log.append(encode_alerts(alerts, "window_start", "calculated_at"), load)
