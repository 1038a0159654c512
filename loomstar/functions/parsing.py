"""Lenient parsing of raw text columns.

Raw source values are strings exactly as the source files hold them. These helpers
turn them into typed values without ever failing a job on bad input: anything that
does not parse becomes NULL, and the caller decides whether that drops the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that count as missing, compared exactly (case-sensitive, untrimmed).
# These are the default missing-value markers of the common CSV readers the source
# files were produced for, plus the empty string.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A decimal number: optional sign, digits with an optional fraction and an optional
# exponent, with whitespace allowed around it. Type suffixes, NaN and infinities are
# not numbers here. No missing-value token matches, so a match never needs a separate
# token test.
_NUMBER = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# A day written year-month-day with one- or two-digit month and day, optionally
# followed by a space or 'T' and anything (a time of day, which is discarded).
# Year 0000 is not a calendar year.
_ISO_DAY = r"(?s)^((?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T].*)?\z"

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c: Column | str) -> Column:
    """True where the raw value is NULL or one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*NULL_TOKENS)


def null_if_token(c: Column | str) -> Column:
    """The raw value, or NULL where it counts as missing."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def text_or_unknown(c: Column | str, fill: str = "Unknown") -> Column:
    """The raw text unchanged, or `fill` where it counts as missing."""
    c = _col(c)
    return F.when(is_null_token(c), F.lit(fill)).otherwise(c)


def number_text(c: Column | str) -> Column:
    """The trimmed numeric text of a raw value, or NULL if it is not a decimal number."""
    return F.nullif(F.regexp_extract(_col(c), _NUMBER, 1), F.lit(""))


def parse_number(c: Column | str) -> Column:
    """Raw text to double; NULL for missing, unparseable or too large values (never NaN or infinite)."""
    return F.nullif(F.nullif(number_text(c).try_cast("double"), F.lit(float("inf"))), F.lit(-float("inf")))


def whole_or_null(x: Column) -> Column:
    """A double as int when it is whole and inside the 32-bit range, else NULL.

    `x` should be a column reference: it is read several times.
    """
    ok = (x == F.floor(x)) & (x >= F.lit(_INT_MIN)) & (x <= F.lit(_INT_MAX))
    return F.when(ok, x.cast("int"))


def whole_out_of_range(x: Column) -> Column:
    """True where a double is a whole number outside the 32-bit integer range."""
    return (x == F.floor(x)) & ((x < F.lit(_INT_MIN)) | (x > F.lit(_INT_MAX)))


def truncated_out_of_range(x: Column) -> Column:
    """True where a double's truncation toward zero does not fit a 32-bit int."""
    return x.isNotNull() & ((x <= F.lit(_INT_MIN - 1)) | (x >= F.lit(_INT_MAX + 1)))


def parse_date(c: Column | str) -> Column:
    """Raw text to date for `yyyy-M-d` (optionally followed by a time); NULL otherwise.

    The date must be a real calendar day: `2020-02-30` and `2019-13-01` give NULL.
    Other layouts such as `d/m/yyyy` are not guessed and give NULL. One regular
    expression cuts the day part (empty when the text does not match, which is
    not a date); the strict date parser then checks the calendar.
    """
    return F.try_to_date(F.regexp_extract(_col(c), _ISO_DAY, 1), "yyyy-M-d")


def zero_pad_key(c: Column | str, width: int = 10) -> Column:
    """Left-pad a key with zeros to `width` characters after an optional sign.

    Longer values are kept whole (never truncated), unlike `lpad`, so two distinct
    long keys can never collapse into one. A NULL stays NULL.
    `c` should be a column reference: it is read several times.
    """
    c = _col(c)
    signed = c.startswith("+") | c.startswith("-")
    sign = F.when(signed, F.substring(c, 1, 1)).otherwise(F.lit(""))
    rest = F.when(signed, F.substring(c, 2, 1 << 30)).otherwise(c)
    zeros = F.repeat(F.lit("0"), F.lit(width) - F.length(c))
    return F.when(F.length(c) >= F.lit(width), c).otherwise(F.concat(sign, zeros, rest))
