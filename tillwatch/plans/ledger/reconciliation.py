"""Measure how duplicate and corrected inserts affect the payment table and the rollup."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, struct

from tillwatch.functions.clock import utc_day
from tillwatch.functions.money import from_cents, to_cents
from tillwatch.operators.ordered import sampled_slices, with_previous_row
from tillwatch.plans.ledger.payments import keep_latest_versions
from tillwatch.plans.ledger.rollup import ROLLUP_KEY, hourly_totals
from tillwatch.schemas import PAYMENT, PAYMENT_KEY


def compute_rollup_adjustments(payments: DataFrame) -> DataFrame:
    """Compute adjustments for merchant hours whose insert-time totals include superseded rows."""

    def compute_totals(df: DataFrame, prefix: str) -> DataFrame:
        renames = {
            "transaction_count": f"{prefix}_count",
            "total_amount": f"{prefix}_amount",
        }
        return (
            hourly_totals(df).select(*ROLLUP_KEY, *renames).withColumnsRenamed(renames)
        )

    return (
        compute_totals(payments, "raw")
        .join(
            compute_totals(keep_latest_versions(payments), "true"),
            list(ROLLUP_KEY),
            "left",
        )
        .fillna({"true_count": 0, "true_amount": 0.0})
        .withColumn("count_repair", col("true_count") - col("raw_count"))
        .withColumn(
            "amount_repair",
            from_cents(to_cents("true_amount") - to_cents("raw_amount")),
        )
        .filter(col("count_repair") != 0)
    )


def duplicates_by_day(payments: DataFrame) -> DataFrame:
    """Count first versions, exact redeliveries and corrections per event date."""
    value_columns = [name for name in PAYMENT.names if name not in PAYMENT_KEY]
    slicing = sampled_slices(payments, PAYMENT_KEY, ["insert_seq"])
    versions = with_previous_row(
        payments, PAYMENT_KEY, ["insert_seq"], slicing, value_columns
    )
    previous = col("previous")
    is_unchanged = struct(*value_columns) == previous.dropFields("insert_seq")
    return versions.groupBy(utc_day("event_time").alias("event_date")).agg(
        count("*").alias("inserted_rows"),
        count_if(previous.isNull()).alias("kept_rows"),
        count_if(is_unchanged).alias("redeliveries"),
        count_if(~is_unchanged).alias("corrections"),
        count_distinct("user_id").alias("users"),
    )
