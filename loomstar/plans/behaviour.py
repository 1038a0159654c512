"""Reports on how customers buy: segments over time, baskets, returning buyers.

As in `loomstar.plans.reports`, sales are aggregated on their own keys before a
dimension is joined. A basket is what one customer bought on one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstar.functions.labels import channel_label
from loomstar.functions.money import mean_2dp, mean_price, money_sum, revenue
from loomstar.functions.packing import packed
from loomstar.plans.reports import monthly_trend_partial
from loomstar.plans.star import Warehouse

PARTNERS = 20
BASKET = ("customer_id", "transaction_date")


def segment_trend(wh: Warehouse) -> DataFrame:
    """Buyers, units, revenue and mean spend per month, age band and club status."""
    segments = wh.dim_customers.select(packed("customer_id").alias("customer_id"), "age_group", "club_member_status")
    per_buyer = monthly_trend_partial(wh.fact).join(segments, "customer_id")
    totals = per_buyer.groupBy("year", "month", "age_group", "club_member_status").agg(
        F.count(F.lit(1)).alias("unique_customers"), F.sum("_n").alias("num_purchases"), F.sum("_s").alias("_s")
    )
    return totals.select(
        "year",
        "month",
        "age_group",
        "club_member_status",
        "unique_customers",
        "num_purchases",
        revenue(F.col("_s")).alias("total_revenue"),
        mean_price(F.col("_s"), F.col("num_purchases")).alias("avg_spend_per_purchase"),
    ).orderBy("year", "month", F.desc("total_revenue"), "age_group", "club_member_status")


def basket_size_by_channel(wh: Warehouse) -> DataFrame:
    """Units per customer and day in each department and channel."""
    departments = wh.dim_articles.select("article_id", "department_name")
    channel = channel_label(F.col("sales_channel")).alias("channel_name")
    bought = wh.fact.groupBy("article_id", *BASKET, channel).agg(F.count(F.lit(1)).alias("units"))
    per_day = (
        bought.join(departments, "article_id")
        .groupBy("department_name", "channel_name", *BASKET)
        .agg(F.sum("units").alias("units"))
    )
    totals = per_day.groupBy("department_name", "channel_name").agg(
        F.sum("units").alias("num_units"), F.count(F.lit(1)).alias("num_customer_days")
    )
    return totals.withColumn("avg_units", mean_2dp(F.col("num_units"), F.col("num_customer_days")))


def cohort_retention(wh: Warehouse) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each later one.

    A customer has one row per month with purchases, so the window that finds the
    first month holds few rows, however active the customer is.
    """
    month = F.trunc("transaction_date", "month").alias("month")
    bought = wh.fact.groupBy("customer_id", month).agg(money_sum(F.col("price")).alias("spent"))
    first = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort_month")
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = (
        bought.select("month", "spent", first)
        .groupBy("cohort_month", since)
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("spent").alias("spent"))
    )
    newcomers = F.when(F.col("months_since") == 0, F.col("active_customers"))
    return active.withColumn("cohort_size", F.max(newcomers).over(Window.partitionBy("cohort_month"))).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        mean_price(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
        revenue(F.col("spent")).alias("total_revenue"),
    )


def bought_together(wh: Warehouse, partners: int = PARTNERS) -> DataFrame:
    """For each article, the articles that most baskets hold together with it.

    `lift` above 1 means more often together than by chance. Equal counts rank by
    partner_id. Each pair is counted once, then listed for both of its articles.
    """
    held = wh.fact.select(*BASKET, "article_id").distinct()
    other = held.select(*(F.col(c).alias(c) for c in BASKET), F.col("article_id").alias("partner_id"))
    pairs = (
        held.join(other, list(BASKET))
        .where("article_id < partner_id")
        .groupBy("article_id", "partner_id")
        .agg(F.count(F.lit(1)).alias("baskets_together"))
    )
    both = F.explode(
        F.array(
            F.struct(F.col("article_id").alias("article_id"), F.col("partner_id").alias("partner_id")),
            F.struct(F.col("partner_id").alias("article_id"), F.col("article_id").alias("partner_id")),
        )
    ).alias("pair")
    most = Window.partitionBy("article_id").orderBy(F.desc("baskets_together"), "partner_id")
    best = (
        pairs.select(both, "baskets_together")
        .select("pair.*", "baskets_together")
        .withColumn("rank", F.row_number().over(most))
        .where(F.col("rank") <= partners)
    )
    baskets = held.groupBy("article_id").agg(F.count(F.lit(1)).alias("baskets"))
    total = wh.fact.select(*BASKET).distinct().agg(F.count(F.lit(1))).scalar()
    chance = F.col("baskets").cast("double") * F.col("partner_baskets").cast("double")
    return (
        best.join(baskets, "article_id")
        .join(baskets.select(F.col("article_id").alias("partner_id"), F.col("baskets").alias("partner_baskets")), "partner_id")
        .select(
            "article_id",
            "rank",
            "partner_id",
            "baskets_together",
            ((F.col("baskets_together") * total).cast("double") / chance).alias("lift"),
        )
    )
