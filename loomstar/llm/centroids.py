"""Grouping of vectors around centroids, in whole numbers and inside the JVM.

Every round compares each vector with the centroids, which are literal arrays in the query:
`zip_with` and `aggregate` add up squared differences, and the least struct of distance and
number names the centroid. The new centroids come from one sum for each component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.llm.tables import stored
from loomstar.llm.vector_search import quantised

LARGEST = 2**26
"""Components of this size or more take no part: their squared distances may pass 64 bits."""

Centroid = list[int]


def whole_vectors(vectors: DataFrame, scale: int = 1024, dims: int = 64) -> DataFrame:
    """vec_id and values, floor(scale * x) of each component, of the vectors that can be grouped.

    Vectors that are null, hold a null, non-finite or huge component (see LARGEST), or do not
    have `dims` components take no part.
    """
    small = F.forall("values", lambda x: F.abs(x) < LARGEST)
    return quantised(vectors.where(F.size("embedding") == dims), scale).where(small)


def drawn(vectors: DataFrame, k: int, seed: int = 3) -> list[Centroid]:
    """Values of the k vectors whose id and seed have the smallest hashes; equal ids by their values."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [list(row["values"]) for row in vectors.orderBy(hashed, "values").limit(k).collect()]


def nearest(centroids: list[Centroid]) -> F.Column:
    """Squared distance to the nearest centroid and its number; the smaller number wins ties."""

    def distance(centroid: Centroid) -> F.Column:
        literal = F.array(*(F.lit(x).cast("long") for x in centroid))
        squares = F.zip_with("values", literal, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x)

    choices = (F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids))
    return F.array_min(F.array(*choices))


def moved(vectors: DataFrame, centroids: list[Centroid]) -> list[Centroid]:
    """Each centroid as the floor of its vectors' mean; one without vectors stays."""
    wide = lambda i: F.sum(F.get("values", F.lit(i)).cast("decimal(18,0)"))
    sums = vectors.withColumn("cluster", nearest(centroids)["cluster"]).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.array(*(wide(i) for i in range(len(centroids[0])))).alias("sums")
    )
    found = list(centroids)
    for row in sums.collect():  # one row for each centroid
        found[row["cluster"]] = [int(total) // row["n"] for total in row["sums"]]
    return found


def clusters(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Group whole-number vectors around k centroids.

    `vectors` has vec_id and values, arrays of one length without nulls, as `whole_vectors` gives
    them. Returns, for each row: vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all rows) and centroid, the values of its
    centroid. Equal vectors may start several centroids; all but the first then stay empty until
    others move away. With fewer than k vectors each of them starts one. Repeated rows count
    each. An empty table gives an empty result.
    """
    table = stored(vectors.select("vec_id", "values"), "whole_vectors")
    centroids = drawn(table, k, seed)
    if not centroids:
        return table.selectExpr(
            "vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "values AS centroid"
        )
    for _ in range(rounds):
        centroids = moved(table, centroids)
    assigned = stored(table.select("vec_id", nearest(centroids).alias("best")).select("vec_id", "best.*"), "clusters")
    totals = {row["cluster"]: int(row["total"]) for row in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(19,0)")).alias("total")
    ).collect()}
    of_cluster = lambda values: F.get(F.array(*values), F.col("cluster"))
    return assigned.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster(F.lit(totals.get(i, 0)).cast("long") for i in range(len(centroids))).alias("cluster_inertia"),
        F.lit(sum(totals.values())).cast("long").alias("inertia"),
        of_cluster(F.array(*(F.lit(x).cast("long") for x in c)) for c in centroids).alias("centroid"),
    )
