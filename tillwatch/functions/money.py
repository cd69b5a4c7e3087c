"""Exact summation of monetary amounts.

Amounts arrive as doubles. Summing them directly makes the rounding error depend on row order, so
a total could fall on either side of a threshold. Whole cents sum exactly in a double (below 2**53
cents) with no performance cost, and an extreme amount cannot overflow and fail a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to the nearest whole number of cents."""
    return rint((col(amount) if isinstance(amount, str) else amount) * 100)


def from_cents(cents: Column) -> Column:
    """Convert cents to an amount; the inverse of :func:`to_cents`."""
    return cents / 100


def money_sum(amount: Column | str) -> Column:
    """Aggregate amounts into an exact total, or 0 if there are no rows."""
    return from_cents(coalesce(F.sum(to_cents(amount)), lit(0.0)))
