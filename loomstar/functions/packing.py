"""Hexadecimal keys as bytes, so that shuffles move half as much.

Customer keys are mostly hashes written as hexadecimal text, which takes two characters for
each byte and which fast compression leaves as long as it is. A packed key begins with a byte
that says whether the rest is such a hash or plain text. Different texts have different packed
keys, so rows can be grouped and joined by them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def packed(text: Column | str) -> Column:
    """The text as bytes; lower-case hexadecimal text takes half its length."""
    t = F.col(text) if isinstance(text, str) else text
    digits = F.unhex(t)
    whole = digits.isNotNull() & (F.length(t) % 2 == 0) & (F.lower(t) == t)
    return F.when(whole, F.concat(F.unhex(F.lit("01")), digits)).otherwise(
        F.concat(F.unhex(F.lit("00")), t.cast("binary"))
    )


def unpacked(key: Column | str) -> Column:
    """The text that `packed` made the key of."""
    k = F.col(key) if isinstance(key, str) else key
    rest = F.substring(k, 2, 2**31 - 1)
    return F.when(F.substring(k, 1, 1) == F.unhex(F.lit("01")), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
