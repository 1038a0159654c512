"""Exact money arithmetic.

Prices are stored as decimal(10,4), rounded once on load. Report totals are exact
decimal sums rounded to 2 places, and means are the exact sum divided by the count,
rounded to 4 places. Spark's ROUND on decimals rounds half away from zero.

Sums run over decimal(14,4) inputs, so the running sum is decimal(24,4) (room for
10^20), and a mean is decimal(24,4) / decimal(13,0) = decimal(38,18): no precision
is lost before the final rounding, for any count below 10^13.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,4)"
REVENUE_TYPE = "decimal(20,2)"
MEAN_TYPE = "decimal(10,4)"
SUM_INPUT_TYPE = "decimal(14,4)"
COUNT_TYPE = "decimal(13,0)"
EXACT_SUM_TYPE = "decimal(24,4)"

# Largest absolute value decimal(10,4) holds is 999999.9999.
PRICE_LIMIT = 1_000_000

def rounded_price(number: Column) -> Column:
    """The cleaned price rounded to 4 decimals, half away from zero.

    Spark converts a double to a decimal through the double's decimal string (its
    shortest form, not its binary expansion), so 0.12345 becomes 0.12345 and
    rounds up to 0.1235. All digits of a double are kept, so it is rounded only once.
    Prices of eleven or more whole digits give NULL, which the range check reports as
    out of range.
    """
    return F.round(number.try_cast("decimal(38,28)"), 4)


def price_out_of_range(rounded: Column, number: Column) -> Column:
    """True where the price parses but its 4-decimal rounding does not fit decimal(10,4)."""
    return number.isNotNull() & (rounded.isNull() | (F.abs(rounded) >= F.lit(PRICE_LIMIT)))


def money_sum(price: Column) -> Column:
    """Exact aggregate sum of a decimal price column (decimal(24,4))."""
    return F.sum(price.cast(SUM_INPUT_TYPE))


def revenue(exact_sum: Column) -> Column:
    """An exact money sum rounded to 2 decimals, as decimal(20,2)."""
    return F.round(exact_sum, 2).cast(REVENUE_TYPE)


def mean_price(exact_sum: Column, count: Column) -> Column:
    """Exact sum over count rounded to 4 decimals, as decimal(10,4).

    The sum is narrowed to decimal(24,4) first: a sum of sums has a wider type, and
    dividing that would make Spark drop quotient digits before the final rounding.
    """
    return F.round(exact_sum.cast(EXACT_SUM_TYPE) / count.cast(COUNT_TYPE), 4).cast(MEAN_TYPE)


def mean_2dp(exact_sum: Column, count: Column) -> Column:
    """Exact sum over count rounded to 2 decimals, as decimal(20,2)."""
    return F.round(exact_sum.cast(EXACT_SUM_TYPE) / count.cast(COUNT_TYPE), 2).cast(REVENUE_TYPE)
