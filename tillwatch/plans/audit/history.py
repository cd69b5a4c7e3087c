"""Look up users' full payment history in the archives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_seconds

from tillwatch.functions.clock import DAY, floor_div, format_utc_iso
from tillwatch.functions.identifiers import require_valid_id
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.measures import total
from tillwatch.operators.ordered import fixed_slices, with_running_aggregates
from tillwatch.schemas import AUDIT_ROW
from tillwatch.sources.workspace import materialize

_NULL_TIME_SENTINEL = 2**62


def user_history(
    archived: DataFrame, user_id: str, *, distinct: bool = False
) -> DataFrame:
    """Return all rows for one user. ``distinct`` drops exact duplicates across archives."""
    history = archived.filter(col("user_id") == require_valid_id(user_id)).select(
        *AUDIT_ROW.names
    )
    return _with_recency_rank(history.distinct() if distinct else history)


def get_user_histories(archived: DataFrame, users: DataFrame) -> DataFrame:
    """Return all rows for each distinct ``user_id`` in ``users``.

    Ranking reads its input several times, so it is materialized to scan the archives only once.
    """
    histories = lookup_join(archived, users.select("user_id").distinct(), ["user_id"])
    return _with_recency_rank(
        materialize(histories.select(*AUDIT_ROW.names), "histories")
    )


def _with_recency_rank(df: DataFrame) -> DataFrame:
    """Add ``recency_rank``: 1 plus the number of the user's later rows. Null times rank last.

    Ranks come from running totals of per-second row counts, bucketed by day, so a long history
    never has to be sorted in a single partition.
    """
    with_age = df.withColumn(
        "age", coalesce(-unix_seconds("event_time"), lit(_NULL_TIME_SENTINEL))
    )
    running_counts = with_running_aggregates(
        with_age.groupBy("user_id", "age").count(),
        ["user_id"],
        ["age"],
        fixed_slices(floor_div(col("age"), DAY)),
        {"up_to": total(col("count"))},
    )
    return (
        lookup_join(with_age, running_counts, ["user_id", "age"])
        .withColumn("event_time", format_utc_iso("event_time"))
        .select(
            *AUDIT_ROW.names, (col("up_to") - col("count") + 1).alias("recency_rank")
        )
    )
