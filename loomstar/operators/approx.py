"""Approximate reports for dashboards, with bounded memory per group.

They use Spark's own sketches. Each task keeps one sketch of bounded size per group and
sketches merge, so no (group, customer) pairs are shuffled. Distinct buyers have a relative
standard error below 1%, and groups of a few buyers are counted all but exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstar.plans.star import Warehouse

SKETCH_BITS = 14
"""Binary logarithm of the cells in a sketch of distinct buyers."""
TOP_K = 20
SHARDS = 64
TRACKED = 10_000
"""Articles that the sketch of one shard can tell apart."""


def _buyers() -> Column:
    sketch = F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS))
    return F.hll_sketch_estimate(sketch).cast("double").alias("unique_customers_est")


def monthly_unique_customers(wh: Warehouse) -> DataFrame:
    """Per month with sales: exact sales count and estimated distinct buyers."""
    d = F.col("transaction_date")
    agg = wh.fact.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count(F.lit(1)).alias("num_transactions"),
        _buyers(),
    )
    return agg.select(
        "year",
        "month",
        F.col("num_transactions").cast("long").alias("num_transactions"),
        "unique_customers_est",
    ).orderBy("year", "month")


def segment_unique_customers(wh: Warehouse) -> DataFrame:
    """Per (age band, club status): exact purchases and estimated distinct buyers."""
    seg = wh.dim_customers.select("customer_id", "age_group", "club_member_status")
    agg = wh.fact.select("customer_id").join(seg, "customer_id").groupBy("age_group", "club_member_status").agg(
        F.count(F.lit(1)).alias("num_purchases"),
        _buyers(),
    )
    return agg.select(
        "age_group",
        "club_member_status",
        F.col("num_purchases").cast("long").alias("num_purchases"),
        "unique_customers_est",
    )


def top_articles(wh: Warehouse, k: int = TOP_K) -> DataFrame:
    """The k best-selling articles by estimated units, ties broken by article_id.

    Articles are spread over SHARDS groups by hash, and each group keeps a sketch of its
    frequent articles. A group with at most TRACKED articles is counted exactly; beyond
    that an estimate errs by no more than about one in 5,000 of the group's sales.
    """
    shard = F.pmod(F.xxhash64("article_id"), F.lit(SHARDS)).alias("shard")
    tops = wh.fact.groupBy(shard).agg(F.expr(f"approx_top_k(article_id, {k}, {TRACKED})").alias("tops"))
    counted = tops.select(F.explode("tops").alias("top")).select(
        F.col("top.item").alias("article_id"), F.col("top.count").cast("double").alias("times_purchased_est")
    )
    return counted.orderBy(F.desc("times_purchased_est"), "article_id").limit(k)
