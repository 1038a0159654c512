"""Mixing sources to target weights.

Weights are given for a tree, say of domains, languages and sources. The token budget goes
down the tree by weight. A branch that cannot fill its share passes the rest to its
siblings; only what all siblings together cannot fill goes to the branches further up.
Each leaf then yields a prefix of its documents in a seeded order, over several epochs
if it is asked for more than it has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstar.llm.tables import stored

DOCUMENTS_PER_BLOCK = 10_000
Path = tuple[str, ...]


def word_count(text: str = "text") -> F.Column:
    """Words separated by white space; null has none."""
    trimmed = F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"\s+", " "))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, " "))).cast("long")


def shares(budget: float, supply: Mapping[str, float], weights: Mapping[str, float]) -> dict[str, float]:
    """Divide a budget among siblings by weight, none getting more than it can supply."""
    given = {name: 0.0 for name in supply}
    waiting = {name for name in supply if weights[name] > 0}
    while waiting:
        total = sum(weights[name] for name in waiting)
        part = {name: budget * weights[name] / total for name in waiting}
        short = {name for name in waiting if supply[name] <= part[name]}
        if not short:
            return given | part
        for name in short:
            given[name] = supply[name]
            budget -= supply[name]
        waiting -= short
    return given


def leaf_budgets(budget: float, supply: Mapping[Path, float], weights: Mapping[Path, float]) -> dict[Path, float]:
    """Tokens to take from each leaf. Branches without a weight of their own weigh 1."""
    if not supply or () in supply:
        return {leaf: min(budget, tokens) for leaf, tokens in supply.items()}
    below: dict[str, dict[Path, float]] = {}
    for leaf, tokens in supply.items():
        below.setdefault(leaf[0], {})[leaf[1:]] = tokens
    parts = shares(
        budget,
        {name: sum(leaves.values()) for name, leaves in below.items()},
        {name: weights.get((name,), 1.0) for name in below},
    )
    found = {}
    for name, leaves in below.items():
        inner = {path[1:]: weight for path, weight in weights.items() if len(path) > 1 and path[0] == name}
        for leaf, tokens in leaf_budgets(parts[name], leaves, inner).items():
            found[(name, *leaf)] = tokens
    return found


def mix(
    documents: DataFrame,
    levels: Sequence[F.Column],
    weights: Mapping[Path, float],
    share: float = 0.5,
    epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Select documents so that their tokens follow the weights of a tree.

    `levels` gives each document's path from the root, `weights` the weight of each path;
    nulls count as "unknown". The result holds `share` of all words of the input, or as much
    as the tree can supply when no document is used more than `epochs` times. Returns the
    columns of `documents` and `epoch`, which replaces a column of that name; a document that is
    taken several times comes back once per epoch. Leaves miss their share by less than one
    document. Rows that repeat a doc_id, or have none, are taken or left together. The number of
    leaves is that of the tree and must fit in the driver; documents may be any number.
    """
    path = F.transform(F.array(*levels), lambda name: F.coalesce(name.cast("string"), F.lit("unknown")))
    sizes = stored(documents.select("doc_id", path.alias("leaf"), word_count().alias("words")), "document_words")
    leaves = sizes.groupBy("leaf").agg(F.sum("words").alias("words"), F.count(F.lit(1)).alias("n")).collect()
    supply = {tuple(x.leaf): x.words for x in leaves if x.words}
    budgets = leaf_budgets(share * sum(supply.values()), {k: n * epochs for k, n in supply.items()}, weights)
    plan = []
    for leaf in leaves:
        words = supply.get(tuple(leaf.leaf), 0)
        whole, rest = divmod(budgets[tuple(leaf.leaf)], words) if words else (0, 0.0)
        plan.append((leaf.leaf, int(whole), float(rest), max(1, leaf.n // DOCUMENTS_PER_BLOCK)))
    spark = documents.sparkSession
    quotas = spark.createDataFrame(plan, "leaf array<string>, whole int, rest double, blocks long")
    place = F.xxhash64(F.lit(seed), F.col("whole"), F.col("doc_id"))

    # Where a leaf's last epoch ends: first by blocks of the order, then within one block.
    placed = sizes.join(F.broadcast(quotas), "leaf").withColumn("place", place)
    block = F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * F.col("blocks"))
    placed = placed.withColumn("block", block)
    before = Window.partitionBy("leaf").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        placed.groupBy("leaf", "block", "rest")
        .agg(F.sum("words").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .where("before < rest AND before + words >= rest")
        .select("leaf", "block", "before")
    )
    inside = Window.partitionBy("leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    ends = (
        placed.join(F.broadcast(cut), ["leaf", "block"])
        .withColumn("reached", F.col("before") + F.sum("words").over(inside) - F.col("words") / 2)
        .where("reached <= rest")
        .groupBy("leaf")
        .agg(F.max("place").alias("last"))
    )
    starts = cut.join(ends, "leaf", "left").select("leaf", F.col("block").alias("cut"), "last")
    bounds = stored(quotas.join(starts, "leaf", "left"), "leaf_bounds")

    names = [c for c in documents.columns if c != "epoch"]
    rows = documents.select(F.struct(*names).alias("row"), F.col("doc_id"), path.alias("leaf"))
    chosen = rows.join(F.broadcast(bounds), "leaf").withColumn("place", place).withColumn("block", block)
    partly = F.coalesce((F.col("block") < F.col("cut")) | (F.col("place") <= F.col("last")), F.lit(False))
    times = F.col("whole") + partly.cast("int")
    return chosen.where(times > 0).select("row.*", F.explode(F.sequence(F.lit(0), times - 1)).alias("epoch"))
