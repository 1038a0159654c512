"""Joins in which one key may hold a large part of all rows.

A join by key sends all rows of a key to one task. Here the rows of a frequent key are dealt
to several pieces, and the other side's row for that key is repeated once for each piece. All
other keys have one piece, so little is repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_KEYS = 1000
TRACKED = 10_000
"""Keys that the sketch of frequent keys can tell apart in one task."""


@dataclass(frozen=True)
class FrequentKeys:
    """Keys with more rows than a quarter of a task's fair share, and the pieces that each is dealt to."""

    keys: tuple[str, ...] = ()
    pieces: int = 1

    def holds(self, key: str) -> Column:
        return F.coalesce(F.col(key).isin(*self.keys), F.lit(False)) if self.keys else F.lit(False)


def frequent_keys(rows: DataFrame, key: str) -> FrequentKeys:
    """Find the frequent keys of `rows` by a sketch; reads only the key column."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = min(MOST_KEYS, 4 * parts)
    seen = rows.agg(F.count(key).alias("n"), F.expr(f"approx_top_k({key}, {most}, {TRACKED})").alias("top")).first()
    share = max(1.0, seen["n"] / (4 * parts))
    large = {top["item"]: top["count"] for top in seen["top"] or () if top["item"] is not None and top["count"] > share}
    return FrequentKeys(tuple(large), min(parts, int(max(large.values()) / share) + 1)) if large else FrequentKeys()


def join_by_key(rows: DataFrame, table: DataFrame, key: str, how: str, frequent: FrequentKeys, deal_by: str = "line_no") -> DataFrame:
    """Join `rows` to a table with one row for each key, dealing frequent keys by `deal_by`."""
    if not frequent.keys:
        return rows.join(table, key, how)
    piece = F.when(frequent.holds(key), F.pmod(F.xxhash64(deal_by), F.lit(frequent.pieces))).otherwise(0)
    every = F.when(frequent.holds(key), F.sequence(F.lit(0), F.lit(frequent.pieces - 1))).otherwise(F.array(F.lit(0)))
    dealt = rows.withColumn("_piece", piece.cast("int"))
    return dealt.join(table.withColumn("_piece", F.explode(every)), [key, "_piece"], how).drop("_piece")
