"""Build the deduplicated payment table from raw inserts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tillwatch.functions.clock import day_number, utc_day, truncate_to_second
from tillwatch.functions.identifiers import is_valid_id
from tillwatch.operators.ranking import keep_latest
from tillwatch.schemas import (
    BOOLEAN,
    DATE,
    LOG_POSITION,
    LONG,
    PAYMENT,
    PAYMENT_DEFAULTS,
    PAYMENT_KEY,
    TIMESTAMP,
    record,
)
from tillwatch.sources.loads import Load
from tillwatch.sources.payment_messages import (
    Registry,
    decode_payments,
    extract_valid_payments,
)
from tillwatch.sources.quarantine import (
    Quarantine,
    filter_rejected,
    clear_decoded_payloads,
)
from tillwatch.sources.tables import KeyedTable
from tillwatch.sources.workspace import cached

# Columns that determine the latest version of a payment, in order of precedence.
VERSION_COLUMNS = (*LOG_POSITION.names, "insert_seq")


def with_event_time(inserts: DataFrame) -> DataFrame:
    """Add ``event_time``, the producer timestamp truncated to seconds."""
    return inserts.withColumn("event_time", truncate_to_second("timestamp_ms"))


def conform(inserts: DataFrame) -> DataFrame:
    """Fill null fields with their defaults and add the event time."""
    return with_event_time(inserts.fillna(PAYMENT_DEFAULTS))


def keep_latest_versions(payments: DataFrame) -> DataFrame:
    """Deduplicate conformed payments, keeping the last inserted version of each."""
    # Inserts arrive roughly in time order, so leading with event_time keeps the sort cheap.
    return keep_latest(
        payments, ["event_time", "user_id", "transaction_id"], ["insert_seq"]
    )


def conformance_report(inserts: DataFrame) -> DataFrame:
    """Report the conformed values, number of defaults used and id validity for each insert."""
    defaults_used = sum(col(name).isNull().cast("int") for name in PAYMENT_DEFAULTS)
    return conform(inserts.withColumn("defaults_used", defaults_used)).select(
        "insert_seq",
        *PAYMENT_DEFAULTS,
        "defaults_used",
        "event_time",
        day_number(utc_day("event_time")).alias("event_day"),
        is_valid_id("user_id").alias("user_id_valid"),
        is_valid_id("merchant_id").alias("merchant_id_valid"),
    )


class PaymentTable(KeyedTable):
    """Table with one row per payment, partitioned by event date.

    Each row tracks its lineage: ``insert_seq`` for a bulk load, a log position for a message.
    The latest message takes precedence over earlier messages and any bulk load. ``recovered`` is
    true for a message replayed from quarantine.
    """

    schema = record(
        PAYMENT,
        LOG_POSITION,
        insert_seq=LONG,
        recovered=BOOLEAN,
        event_time=TIMESTAMP,
        event_date=DATE,
    )
    order = PAYMENT_KEY

    def partition_value(self) -> Column:
        return utc_day("event_time")

    def fold(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in PAYMENT.names if name not in PAYMENT_KEY] + [
            "recovered"
        ]
        version = struct(*VERSION_COLUMNS, *value_columns)
        return (
            df.groupBy("event_date", *PAYMENT_KEY)
            .agg(F.max(version).alias("last"), F.max("insert_seq").alias("insert_seq"))
            .withColumns(
                {name: col("last")[name] for name in LOG_POSITION.names + value_columns}
            )
            .select(*self.schema.names)
        )


def merge_action() -> Column:
    """Return a payment row's upsert outcome: ``inserted``, ``replaced`` or ``kept``."""
    return (
        when(col("log_offset").isNull(), "kept")
        .when(col("insert_seq").isNull(), "inserted")
        .otherwise("replaced")
    )


def load_inserts(inserts: DataFrame, table: PaymentTable) -> None:
    """Rebuild the table from raw inserts. The load is idempotent."""
    table.replace(conform(inserts))


def merge_backlog(
    messages: DataFrame,
    registry: Registry,
    table: PaymentTable,
    quarantine: Quarantine,
    load: Load,
) -> None:
    """Upsert log messages into the table, reading and writing only the affected date partitions."""
    with cached(clear_decoded_payloads(decode_payments(messages, registry))) as decoded:
        quarantine.append(filter_rejected(decoded), load)
        table.merge(extract_valid_payments(decoded), load, look_ahead=True)
