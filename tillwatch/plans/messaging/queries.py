"""Message log jobs over a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower

from tillwatch.plans.inputs import registry
from tillwatch.plans.messaging import health, publishing
from tillwatch.schemas import ALERT, LONG, PAYMENT, TIMESTAMP
from tillwatch.sources.alert_messages import decode_alerts, extract_valid_alerts
from tillwatch.sources.loads import Load
from tillwatch.sources.logs import (
    ALERT_LOG_PARTITIONS,
    PAYMENT_LOG_PARTITIONS,
    FolderLog,
)
from tillwatch.sources.payment_messages import decode_payments, extract_valid_payments
from tillwatch.sources.quarantine import Quarantine, filter_rejected
from tillwatch.sources.snapshot import read_table
from tillwatch.sources.workspace import new_scratch_path

_LOG_POSITION_COLUMNS = ("log_partition", "log_offset")


def _read_decoded_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_payments(
        read_table(spark, data_dir, "payment_topic"), registry(spark, data_dir)
    )


def _quarantine_rejected(decoded: DataFrame) -> DataFrame:
    quarantine = Quarantine(
        decoded.sparkSession, new_scratch_path(decoded.sparkSession, "quarantine")
    )
    quarantine.append(filter_rejected(decoded), Load("backlog"))
    value_bytes = length("msg_value").cast("long").alias("value_bytes")
    return quarantine.read().select(*_LOG_POSITION_COLUMNS, "cause", value_bytes)


def decode_payment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid payment messages across all writer schema versions.

    Fields are matched by name. Fields missing from an older schema get their defaults, and extra
    fields are dropped. Messages are not deduplicated.
    """
    payments = extract_valid_payments(_read_decoded_payments(spark, data_dir))
    return payments.select(
        *_LOG_POSITION_COLUMNS, "schema_id", *PAYMENT.names, "event_time"
    )


def payment_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine undecodable payment messages and list them with their rejection cause.

    The cause is ``no_value``, ``bad_frame``, ``unknown_schema`` or ``bad_body``. The quarantine
    keeps the original bytes, so ``replay_quarantine`` can merge them once their schema is known.
    """
    return _quarantine_rejected(_read_decoded_payments(spark, data_dir))


def decode_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the valid messages in the alert log."""
    decoded = decode_alerts(read_table(spark, data_dir, "alert_topic"))
    return extract_valid_alerts(decoded).select(*_LOG_POSITION_COLUMNS, *ALERT.names)


def alert_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid alert messages and list them with their rejection cause.

    The cause is ``no_value``, ``not_an_object`` or ``bad_field``.
    """
    return _quarantine_rejected(
        decode_alerts(read_table(spark, data_dir, "alert_topic"))
    )


def publish_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all inserts to a new payment log and return the written messages.

    Used for replays and backfills. Each user's messages go to one of twelve partitions, in
    insertion order.
    """
    log = FolderLog(
        spark, new_scratch_path(spark, "payment-log"), PAYMENT_LOG_PARTITIONS
    )
    publishing.send_payments(
        read_table(spark, data_dir, "payments"), log, Load("backfill")
    )
    return log.read(insert_seq=LONG).select(
        "insert_seq",
        col("msg_key").cast("string"),
        lower(F.hex("msg_value")).alias("value_hex"),
        *_LOG_POSITION_COLUMNS,
    )


def republish_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored alerts to a new alert log and return the written messages.

    This backfills the log for a new consumer. Each user's alerts go to one of three partitions.
    """
    log = FolderLog(spark, new_scratch_path(spark, "alert-log"), ALERT_LOG_PARTITIONS)
    publishing.publish_alerts(
        read_table(spark, data_dir, "stored_alerts"), log, Load("refill")
    )
    return log.read(window_start=TIMESTAMP, calculated_at=TIMESTAMP).select(
        col("msg_key").cast("string"),
        "window_start",
        "calculated_at",
        col("msg_value").cast("string"),
    )


def schema_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage of each payment schema version, with its missing and extra fields.

    Shows when an old version can be retired and exposes producers that use an unregistered id.
    """
    return health.schema_usage(
        read_table(spark, data_dir, "payment_topic"),
        read_table(spark, data_dir, "payload_schemas"),
    )


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew, hot keys, null keys and offset gaps for every partition of both topics.

    A hot partition is a bottleneck regardless of the number of consumers. Undecodable messages
    are included.
    """
    topics = ("payment_topic", "alert_topic")
    return health.partition_health(
        {topic: read_table(spark, data_dir, topic) for topic in topics}
    )
