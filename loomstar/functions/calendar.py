"""Calendar attributes of a day, as stored in the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def monday_week_of_year(d: Column) -> Column:
    """Week of the year with Monday as its first day, 0-53.

    Days before the year's first Monday are week 0. This is not the ISO week:
    2019-01-01 (a Tuesday) is week 0 here but ISO week 1.
    """
    # weekday(): Monday = 0 ... Sunday = 6.
    return ((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7)).cast("int")


def calendar_columns(d: Column) -> dict[str, Column]:
    """The date dimension's attributes of day `d`, in table order (without the key)."""
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "week": monday_week_of_year(d),
        "day_of_week": F.weekday(d),
        "day_name": F.date_format(d, "EEEE"),
        "is_weekend": F.weekday(d) >= F.lit(5),
    }
