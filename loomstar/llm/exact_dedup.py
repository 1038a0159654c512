"""Exact duplicates by sorting contents.

Texts are dealt to range partitions by sampled splitters over the first characters and
a fingerprint, each partition is sorted externally, and rows next to each other are
compared in full. A text that fills more than a partition's fair share is dealt in
slices, which meet again as one row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstar.llm.tables import partitions, stored

LEAD = 32
"""Characters of a text that the splitters see; bounds what sampling brings to the driver."""


def normalised(text: str = "text") -> F.Column:
    """Text with each run of blanks as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_groups(documents: DataFrame) -> DataFrame:
    """Group documents whose normalised texts are identical.

    Returns doc_id, keep_id (smallest doc_id with that text), group_size, kept and
    text_sha256, one row for each row of `documents`. Null and empty texts are equal.
    Rows that repeat a doc_id count each and share its fate; rows without a doc_id are
    kept only if no row with the same text has one. Other columns are not read.
    """
    parts = partitions(documents.sparkSession)
    fair = documents.count() / parts
    texts = documents.select("doc_id", normalised().alias("body")).withColumn("print", F.xxhash64("body"))
    # More than a fair share each: at most as many texts as there are partitions.
    large = (
        texts.groupBy("print")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > fair)
        .select("print", F.ceil(F.col("copies") / F.lit(fair)).alias("slices"))
    )
    dealt = texts.join(F.broadcast(large), "print", "left").select(
        "doc_id",
        "body",
        "print",
        F.substring("body", 1, LEAD).alias("lead"),
        F.when(F.col("slices") > 1, F.pmod(F.xxhash64("doc_id"), "slices")).alias("slice"),
    )
    # The window sorts by all four columns and compares each row with the one before it.
    same = Window.partitionBy("lead", "print", "slice", "body")
    groups = stored(
        dealt.repartitionByRange("lead", "print", "slice").select(
            "doc_id",
            "slice",
            F.sha2("body", 256).alias("text_sha256"),
            F.min("doc_id").over(same).alias("first_id"),
            F.count(F.lit(1)).over(same).alias("copies"),
        ),
        "exact_groups",
    )
    whole = (
        groups.where(F.col("slice").isNotNull())
        .groupBy("text_sha256", "slice")
        .agg(F.min("first_id").alias("first_id"), F.max("copies").alias("copies"))
        .groupBy("text_sha256")
        .agg(F.min("first_id").alias("all_first"), F.sum("copies").alias("all_copies"))
    )
    keep = F.coalesce("all_first", "first_id")
    return groups.join(F.broadcast(whole), "text_sha256", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("all_copies", "copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
