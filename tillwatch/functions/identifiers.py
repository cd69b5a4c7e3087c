"""Validation of user and merchant IDs against the format the serving layer accepts."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

# 1 to 80 ASCII letters, digits, underscores or hyphens.
ID_PATTERN = "[A-Za-z0-9_-]{1,80}"


def is_valid_id(column: str) -> Column:
    """Return whether the entire value is a valid ID. Nulls and trailing newlines are invalid."""
    return coalesce(col(column).rlike(rf"\A{ID_PATTERN}\z"), lit(False))


def require_valid_id(value: str) -> str:
    """Return ``value`` if it is a valid ID; otherwise raise ``ValueError``."""
    if not isinstance(value, str) or re.fullmatch(ID_PATTERN, value) is None:
        raise ValueError(f"malformed id {value!r}: expected {ID_PATTERN}")
    return value
