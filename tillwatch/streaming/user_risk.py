"""A serving table with the latest alert for each user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillwatch.schemas import ALERT_RECENCY, DOUBLE, INT, LONG, STORED_ALERT, record
from tillwatch.sources.tables import UserTable
from tillwatch.streaming.running import Run


class UserRiskTable(UserTable):
    """Stores each user's latest alert record, total alert count and peak risk score."""

    schema = record(STORED_ALERT, alert_rows=LONG, peak_score=DOUBLE, bucket=INT)

    def fold(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("user_id")
            .agg(
                F.max(struct(*ALERT_RECENCY)).alias("newest"),
                F.sum("alert_rows").alias("alert_rows"),
                F.max("peak_score").alias("peak_score"),
            )
            .select("user_id", "newest.*", "alert_rows", "peak_score")
            .withColumn(self.partition, self.partition_value())
        )


def start_user_risk(
    alerts: DataFrame, table: UserRiskTable, run: Run
) -> StreamingQuery:
    """Start a query that upserts one row per user in each batch. Alerts may arrive in any order."""
    summaries = alerts.withColumns(
        {"alert_rows": lit(1), "peak_score": col("risk_score")}
    )
    return run.each_batch(summaries, lambda batch: batch.store(table, batch.rows))
