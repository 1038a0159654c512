"""Exact search for the highest inner products with k-d trees.

Vectors are dealt to shards, and each shard is split at medians into leaves with tight
bounding boxes. A query visits the leaves in the order of the highest product that their
box allows, and stops when no box can beat its k-th best score. Every query searches
one shard first; the k-th score found there goes with it to all the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstar.llm.tables import stored

SHARD = 20_000
LEAF = 256
NONE = -(2**63)


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and floor(scale * x) of each component; vectors with a missing or infinite one go."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col("vec_id").isNotNull() & sound).select("vec_id", values.alias("values"))


def leaves(values: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf: halves at the median of the widest dimension, until small or all equal."""
    found, open_ = [], [np.arange(len(values))]
    while open_:
        rows = open_.pop()
        part = values[rows]
        width = part.max(axis=0) - part.min(axis=0) if part.shape[1] else np.zeros(1)
        if len(rows) <= LEAF or not width.max():
            found.append(rows)
            continue
        order = np.argsort(part[:, width.argmax()], kind="stable")
        open_ += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return found


def search(ids: np.ndarray, values: np.ndarray, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Best k rows for each query whose score is not below the query's `least`."""
    asked = np.stack(queries["values"]).astype(np.int64)
    largest = int(np.abs(values).max(initial=0)) * int(np.abs(asked).max(initial=0)) * max(1, values.shape[1])
    if largest < 2**53:  # products are whole numbers that floats hold exactly, and floats are faster
        values, asked = values.astype(np.float64), asked.astype(np.float64)
    parts = leaves(values)
    low = np.stack([values[rows].min(axis=0) for rows in parts])
    high = np.stack([values[rows].max(axis=0) for rows in parts])
    bounds = np.maximum(asked, 0) @ high.T + np.minimum(asked, 0) @ low.T
    found = []
    for query_id, query, bound, least in zip(queries["vec_id"], asked, bounds, queries["least"]):
        order = np.argsort(-bound, kind="stable")
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        at, step = 0, 1
        while at < len(order) and bound[order[at]] >= least:
            rows = np.concatenate([parts[i] for i in order[at : at + step]])
            scores = (values[rows] @ query).astype(np.int64)
            near = (scores >= least) & (ids[rows] != query_id)
            best_ids, best = np.r_[best_ids, ids[rows][near]], np.r_[best, scores[near]]
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
            if len(best) == k:
                least = max(least, int(best[-1]))
            at, step = at + step, step * 2
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best}))
    return pd.concat(found, ignore_index=True)


def top_products(vectors: DataFrame, is_query: F.Column, k: int = 5, shard_rows: int = SHARD) -> DataFrame:
    """The k vectors with the highest integer inner product for each query.

    `vectors` has vec_id and values (whole numbers, as `quantised` gives them); queries are its rows where
    `is_query` holds. Returns query_id, rank (from 1), vec_id and score; equal scores rank by
    smaller vec_id. A query does not find rows with its own vec_id. Vectors of different lengths
    never meet. Blocks of queries meet shards, each of about `shard_rows` rows, so no task
    holds all of either.
    """
    table = stored(vectors.select("vec_id", "values", F.size("values").alias("dims")), "vectors")
    asked = table.where(is_query)
    shards, blocks = (max(1, -(-rows.count() // shard_rows)) for rows in (table, asked))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def meet(key: tuple, rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(rows["vec_id"].to_numpy(), np.stack(rows["values"]).astype(np.int64), queries, k)

    def met(queries: DataFrame) -> DataFrame:
        keys = ("dims", "shard", "block")
        rows = table.select("vec_id", "values", "dims", shard.alias("shard"), every(blocks).alias("block"))
        # New names for the same columns: both sides come from one table.
        queries = queries.select(*(F.col(c).alias(c) for c in ("vec_id", "values", "least", *keys)))
        return (
            rows.groupBy(*keys)
            .cogroup(queries.groupBy(*keys))
            .applyInPandas(meet, "query_id long, vec_id long, score long")
        )

    queries = asked.select("vec_id", "values", "dims", block.alias("block"))
    home = queries.withColumn("shard", shard)
    first = stored(met(home.withColumn("least", F.lit(NONE))), "first_products")
    reached = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.count("*").alias("n"), F.min("score").alias("kth"))
    least = F.when(F.col("n") >= k, F.col("kth")).otherwise(F.lit(NONE))
    others = (
        home.withColumnRenamed("shard", "home")
        .join(reached, "vec_id", "left")
        .select("vec_id", "values", "dims", "block", "home", least.alias("least"), every(shards).alias("shard"))
        .where("shard != home")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = first.union(met(others)) if shards > 1 else first
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
