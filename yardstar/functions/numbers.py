"""Exact decimal arithmetic for money, means and percentages. Ties round away from zero (HALF_UP)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

MONEY_TOTAL_TYPE = "decimal(20,2)"


def percent_of(part: str, total: str) -> Column:
    """Return 100 * part / total to two decimal places, or null if total is 0: 23 of 160 is 14.38, not 14.37."""
    return try_divide(col(part).cast("decimal(18,0)") * 100, col(total)).cast(
        "decimal(5,2)"
    )


def exact_mean(column: str) -> Column:
    """Return the mean of a decimal column to six places, avoiding the conversion to double in Spark's `avg`."""
    return try_divide(F.sum(column), count(column)).cast("decimal(14,6)")


def money_or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return money_or_zero(F.sum(amount))
