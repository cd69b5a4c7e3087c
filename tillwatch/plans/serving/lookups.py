"""Single and batch lookups of a merchant's latest hourly totals and a user's latest alerts.

IDs are compared as column values and never interpolated into SQL.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, inline, sort_array, struct

from tillwatch.functions.clock import format_utc
from tillwatch.functions.identifiers import require_valid_id
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ranking import top_per_key
from tillwatch.plans.ledger.rollup import merge_partials
from tillwatch.plans.serving.requests import ROW_LIMITS, filter_valid_lookups
from tillwatch.schemas import ALERT_RECENCY, STORED_ALERT, TIMESTAMP


def newest_hours(partials: DataFrame, limit: int) -> DataFrame:
    """Merge partials and return each merchant's latest active hours (``recency_rank`` 1 is newest)."""
    hourly_totals = merge_partials(partials)
    newest_first = [desc("hour_start")]
    return top_per_key(
        hourly_totals, ["merchant_id"], newest_first, limit, "recency_rank"
    )


def newest_alerts(alerts: DataFrame, limit: int) -> DataFrame:
    """Return each user's latest alerts (``recency_rank`` 1 is newest)."""
    stored_alerts = alerts.select(STORED_ALERT.names)
    newest_first = list(map(desc, ALERT_RECENCY))
    return top_per_key(stored_alerts, ["user_id"], newest_first, limit, "recency_rank")


def merchant_stats(
    partials: DataFrame, merchant_id: str, limit: int | None = None
) -> DataFrame:
    """Return a merchant's hourly totals, newest first. The ID filter is pushed down to Parquet."""
    hourly_totals = merge_partials(
        partials.filter(col("merchant_id") == require_valid_id(merchant_id))
    )
    row_limit = ROW_LIMITS["merchant_stats"].resolve(limit)
    return _format_timestamps(
        hourly_totals.orderBy(desc("hour_start")).limit(row_limit)
    )


def risk_scores(alerts: DataFrame, user_id: str, limit: int | None = None) -> DataFrame:
    """Return a user's alerts, newest first. The ID filter is pushed down to Parquet."""
    user_alerts = alerts.filter(col("user_id") == require_valid_id(user_id)).select(
        STORED_ALERT.names
    )
    row_limit = ROW_LIMITS["risk_scores"].resolve(limit)
    return _format_timestamps(
        user_alerts.orderBy(*map(desc, ALERT_RECENCY)).limit(row_limit)
    )


def lookup_merchant_stats(lookups: DataFrame, partials: DataFrame) -> DataFrame:
    """Return :func:`merchant_stats` results for every valid request of that kind."""
    return _serve_lookups(
        lookups, "merchant_stats", partials, "merchant_id", newest_hours
    )


def lookup_risk_scores(lookups: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return :func:`risk_scores` results for every valid request of that kind."""
    return _serve_lookups(lookups, "risk_scores", alerts, "user_id", newest_alerts)


def _serve_lookups(
    lookups: DataFrame,
    kind: str,
    source: DataFrame,
    join_key: str,
    get_latest: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Compute results once per requested key at the maximum limit, then slice them per request."""
    requests = filter_valid_lookups(lookups, kind).withColumnRenamed(
        "subject_id", join_key
    )
    matched = lookup_join(
        source, requests.select(join_key).distinct(), [join_key], "left_semi"
    )
    ranked = _format_timestamps(get_latest(matched, ROW_LIMITS[kind].highest))
    row_struct = struct("recency_rank", *ranked.drop("recency_rank").columns)
    results = ranked.groupBy(join_key).agg(
        sort_array(collect_list(row_struct)).alias("lines")
    )
    return lookup_join(requests, results, [join_key]).select(
        "lookup_id", inline(F.slice("lines", 1, col("effective_limit")))
    )


def _format_timestamps(df: DataFrame) -> DataFrame:
    timestamp_cols = [field.name for field in df.schema if field.dataType == TIMESTAMP]
    return df.withColumns({name: format_utc(name) for name in timestamp_cols})
