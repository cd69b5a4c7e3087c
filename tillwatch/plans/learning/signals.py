"""Point-in-time payment features for the models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import log, log1p

from tillwatch.functions.clock import MINUTE, seconds_between
from tillwatch.operators.joins import lookup_join
from tillwatch.plans.risk.windows import WINDOW_MINUTES, with_trailing_measures
from tillwatch.schemas import PAYMENT_KEY
from tillwatch.sources.workspace import materialize, scratch

FEATURE_COLUMNS = ("size", "spend", "pace", "devices", "spread", "new_device")

_ID_COLUMNS = ("insert_seq", *PAYMENT_KEY)
_INPUT_COLUMNS = ("amount", "latitude", "longitude", "device_fingerprint")


def build_payment_features(payments: DataFrame) -> DataFrame:
    """Compute the :data:`FEATURE_COLUMNS` for each payment. No feature depends on a later payment.

    Amounts, counts and distances span orders of magnitude, so they are log-transformed. A device
    counts as new for ten minutes from the user's first payment with it.
    """
    join_keys = ["user_id", "device_fingerprint"]
    first_seen = payments.groupBy(*join_keys).agg(
        F.min("event_time").alias("first_used_at")
    )
    device_age = seconds_between("first_used_at", "event_time")
    return with_trailing_measures(
        lookup_join(payments, first_seen, join_keys), payments
    ).select(
        *_ID_COLUMNS,
        log1p(F.abs("amount")).alias("size"),
        log1p(F.abs("total_amount")).alias("spend"),
        log("transaction_count").alias("pace"),
        log("distinct_devices").alias("devices"),
        log1p("geo_spread_km").alias("spread"),
        (device_age < WINDOW_MINUTES * MINUTE).cast("double").alias("new_device"),
    )


def materialize_payment_features(payments: DataFrame) -> DataFrame:
    """Materialize :func:`build_payment_features`, since both training and scoring read the result.

    Building the features reads the payments three times, so those are materialized first.
    """
    with scratch(payments.sparkSession) as save:
        input_df = save(payments.select(*_ID_COLUMNS, *_INPUT_COLUMNS))
        return materialize(build_payment_features(input_df), "signals")
