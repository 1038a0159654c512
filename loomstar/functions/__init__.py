"""Column expressions used throughout the warehouse build.

Every function here returns a `pyspark.sql.Column` built only from Spark's
built-in functions, so it stays inside whole-stage code generation.
"""

from loomstar.functions.calendar import calendar_columns, monday_week_of_year
from loomstar.functions.labels import age_band, channel_label
from loomstar.functions.money import mean_price, revenue
from loomstar.functions.parsing import (
    NULL_TOKENS,
    is_null_token,
    null_if_token,
    parse_date,
    parse_number,
    whole_or_null,
    text_or_unknown,
    zero_pad_key,
)

__all__ = [
    "NULL_TOKENS",
    "age_band",
    "calendar_columns",
    "channel_label",
    "is_null_token",
    "mean_price",
    "monday_week_of_year",
    "null_if_token",
    "parse_date",
    "parse_number",
    "whole_or_null",
    "revenue",
    "text_or_unknown",
    "zero_pad_key",
]
