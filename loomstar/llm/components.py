"""Classes of things that links connect, found by Spark jobs over the link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.llm.tables import stored


def connected(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id is connected to.

    `links` has columns a and b; returns id and class_id for every id in it. Each turn
    gives every id the smallest class among its neighbours and then the class of that
    class, so that long chains halve. It ends when a turn changes nothing.
    """
    both = stored(
        links.select("a", "b").union(links.select("b", "a")).where("a IS NOT NULL AND b IS NOT NULL").distinct(),
        "links",
    )
    classes = stored(
        both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")).select(
            "id", F.least("id", "near").alias("class_id")
        ),
        "classes",
    )
    while True:
        near = (
            both.join(classes.select(F.col("id").alias("b"), F.col("class_id").alias("near")), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("near").alias("near"))
        )
        lower = classes.join(near, "id").select(
            "id", F.col("class_id").alias("was"), F.least("class_id", "near").alias("now")
        )
        jump = classes.select(F.col("id").alias("now"), F.col("class_id").alias("beyond"))
        turned = stored(
            lower.join(jump, "now", "left").select("id", "was", F.least("now", "beyond").alias("class_id")),
            "classes",
        )
        classes = turned.select("id", "class_id")
        if turned.where("was != class_id").isEmpty():
            return classes
