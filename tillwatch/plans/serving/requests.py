"""Validation of single and batch lookup requests."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, when

from tillwatch.functions.identifiers import is_valid_id

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Limit:
    """An integer request parameter with a default and a valid range of 1 to ``highest``."""

    default: int
    highest: int

    def resolve(self, value: int | None) -> int:
        """Return ``value``, or the default if it is None. Raise ``ValueError`` if it is invalid."""
        if value is None:
            return self.default
        if not isinstance(value, int) or not 1 <= value <= self.highest:
            raise ValueError(
                f"{value!r} is not a whole number from 1 to {self.highest}"
            )
        return value


# Row limits by lookup kind. User history lookups have no limit.
ROW_LIMITS = {
    "merchant_stats": Limit(default=24, highest=168),
    "risk_scores": Limit(default=20, highest=100),
}
LOOKUP_KINDS = (*ROW_LIMITS, "user_history")


def validate_lookups(lookups: DataFrame) -> DataFrame:
    """Add the validation ``outcome`` and, for valid row-limited lookups, ``effective_limit``."""
    kind = col("kind")
    default_limit = coalesce(
        *(when(kind == name, spec.default) for name, spec in ROW_LIMITS.items())
    )
    max_limit = coalesce(
        *(when(kind == name, spec.highest) for name, spec in ROW_LIMITS.items())
    )
    limit = when(default_limit.isNotNull(), coalesce("row_limit", default_limit))
    outcome = (
        when(kind.isNull() | ~kind.isin(*LOOKUP_KINDS), "unknown_kind")
        .when(~limit.between(1, max_limit), "bad_limit")
        .when(~is_valid_id("subject_id"), "bad_id")
        .otherwise("ok")
    )
    return lookups.withColumn("outcome", outcome).withColumn(
        "effective_limit", when(col("outcome") == "ok", limit).cast("int")
    )


def filter_valid_lookups(lookups: DataFrame, kind: str) -> DataFrame:
    """Return the valid lookups of the given kind."""
    return validate_lookups(lookups.filter(col("kind") == kind)).filter(
        col("outcome") == "ok"
    )


def write_rejected_lookups(lookups: DataFrame, kind: str, path: str) -> int:
    """Write rejected lookups of the given kind with their outcome, and return the row count."""
    rejected = validate_lookups(lookups.filter(col("kind") == kind)).filter(
        col("outcome") != "ok"
    )
    observation = Observation()
    rejected.drop("effective_limit").observe(
        observation, count("*").alias("rows")
    ).write.parquet(path)
    logger.info(
        "refused %d %s lookups; they are listed in %s",
        observation.get["rows"],
        kind,
        path,
    )
    return observation.get["rows"]
