"""Shared column expressions that keep the views and reports consistent."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit


def full_name(first: Column | str, last: Column | str) -> Column:
    """Concatenate the first and last name with a space; return null if either is null."""
    return concat(first, lit(" "), last)


def remaining_stock(stock: str, sold: str) -> Column:
    """Return stock minus units sold. The result is negative when oversold, and null if either input is null."""
    return col(stock).cast("bigint") - col(sold)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so that its negation includes the null cases."""
    return condition.eqNullSafe(True)


def matches_selection(column: str, values: Sequence[str]) -> Column:
    """Build an exact-match filter on ``values``. An empty selection matches every row."""
    return col(column).isin(list(values)) if values else lit(True)
