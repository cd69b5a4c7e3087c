"""Transaction fraud verdicts derived from analyst labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillwatch.operators.joins import lookup_join


def get_latest_verdicts(labels: DataFrame) -> DataFrame:
    """Return each transaction's latest non-null label as ``verdict``; ties resolve to fraud."""
    is_fraud = col("is_fraud")
    latest_fraud_at = F.max(when(is_fraud, col("labeled_at")))
    return (
        labels.filter(is_fraud.isNotNull())
        .groupBy("transaction_id")
        .agg(latest_fraud_at.eqNullSafe(F.max("labeled_at")).alias("verdict"))
    )


def with_verdict(
    payments: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``verdict`` onto payments; an inner join drops payments without one."""
    return lookup_join(payments, get_latest_verdicts(labels), ["transaction_id"], how)
