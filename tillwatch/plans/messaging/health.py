"""Message log health checks that do not require decoding payloads."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    from_json,
    length,
    lit,
    sort_array,
    when,
)

from tillwatch.schemas import PAYMENT
from tillwatch.sources.payment_messages import framed_schema_id


def schema_usage(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Report traffic and differences from ``PAYMENT`` for each registered or observed schema id."""
    schema_fields = from_json("schema_json", "fields array<struct<name: string>>")[
        "fields"
    ]["name"]
    expected_fields = lit(PAYMENT.names)

    def format_fields(fields: Column) -> Column:
        return array_join(sort_array(fields), ",")

    versions = schemas.select(
        "schema_id",
        lit(True).alias("registered"),
        format_fields(array_except(expected_fields, schema_fields)).alias(
            "missing_fields"
        ),
        format_fields(array_except(schema_fields, expected_fields)).alias(
            "extra_fields"
        ),
    )
    traffic = (
        messages.groupBy(framed_schema_id().alias("schema_id"))
        .agg(
            count("*").alias("messages"),
            F.min("log_time").alias("first_seen"),
            F.max("log_time").alias("last_seen"),
        )
        .filter(col("schema_id").isNotNull())
    )
    return versions.join(traffic, "schema_id", "full").fillna(
        {"registered": False, "messages": 0}
    )


def partition_health(messages_by_topic: Mapping[str, DataFrame]) -> DataFrame:
    """Report size, offset gaps and key skew for each topic partition."""
    topic_dfs = (
        messages.withColumn("topic", lit(topic))
        for topic, messages in messages_by_topic.items()
    )
    key_stats = (
        reduce(DataFrame.unionByName, topic_dfs)
        .groupBy("topic", "log_partition", "msg_key")
        .agg(
            count("*").alias("sent"),
            F.sum(coalesce(length("msg_value"), lit(0))).alias("bytes"),
            F.min("log_offset").alias("first"),
            F.max("log_offset").alias("last"),
        )
    )
    has_key = col("msg_key").isNotNull()
    message_count = col("sent")
    return key_stats.groupBy("topic", "log_partition").agg(
        F.sum(message_count).alias("messages"),
        F.sum("bytes").alias("value_bytes"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        (F.max("last") - F.min("first") - F.sum(message_count) + 1).alias(
            "missing_offsets"
        ),
        F.sum(when(has_key, 0).otherwise(message_count)).alias("null_keys"),
        count_if(has_key).alias("distinct_keys"),
        F.max(when(has_key, message_count).otherwise(0)).alias("top_key_messages"),
    )
