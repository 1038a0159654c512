"""Business labels derived from a single value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands: (exclusive upper bound, label), checked in order; ages at or above
# the last bound get OPEN_BAND. No range check, so -1 is 'Under 18'.
AGE_BANDS: tuple[tuple[float, str], ...] = (
    (18, "Under 18"),
    (25, "18-24"),
    (35, "25-34"),
    (45, "35-44"),
    (55, "45-54"),
)
OPEN_BAND = "55+"
UNKNOWN = "Unknown"

# Sales channel codes and their labels; any other code, or none, is UNKNOWN.
CHANNEL_LABELS: tuple[tuple[int, str], ...] = ((1, "Online"), (2, "In-Store"))


def age_band(
    age: Column,
    bands: Sequence[tuple[float, str]] = AGE_BANDS,
    open_band: str = OPEN_BAND,
    unknown: str = UNKNOWN,
) -> Column:
    """Age band label; NULL age gives `unknown`."""
    expr = F.when(age.isNull(), F.lit(unknown))
    for bound, label in bands:
        expr = expr.when(age < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(open_band))


def channel_label(
    channel: Column,
    labels: Sequence[tuple[int, str]] = CHANNEL_LABELS,
    unknown: str = UNKNOWN,
) -> Column:
    """Channel name for a channel code; anything unlisted or NULL gives `unknown`."""
    expr = None
    for code, label in labels:
        cond = channel == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(unknown) if expr is None else expr.otherwise(F.lit(unknown))
