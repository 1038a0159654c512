"""The six business reports, plus the per-customer summary they share.

Every report is defined over the star (one row per stored sale joined to its
day, article and customer). To keep the big shuffle small, each report first
aggregates the fact on the fact's own keys (article, customer, day parts,
channel) -- Spark combines those partial sums map-side, so a best-selling
article or a very active customer costs one partial row per task -- and only then
joins the much smaller result to a dimension. Sums are exact decimals, so
summing partial sums gives exactly the one-pass answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.functions.labels import channel_label
from loomstar.functions.money import mean_2dp, mean_price, money_sum, revenue
from loomstar.functions.packing import packed, unpacked
from loomstar.plans.star import Warehouse

REPORT_NAMES = (
    "category_price_by_year",
    "top_articles",
    "monthly_trend",
    "customer_segments",
    "channel_by_department",
    "customer_loyalty",
)

TOP_K = 20
REPEAT_ABOVE = 1
LOYAL_ABOVE = 5


def _unicode(c: str):
    """Sort key for text in Unicode collation order (letters before case)."""
    return F.collate(F.col(c), "UNICODE")


def _partial(fact: DataFrame, *keys) -> DataFrame:
    """Rows (`_n`) and exact price sum (`_s`) per fact-side key.

    A fact that is already partially aggregated (it has `_n` and `_s`, as the
    streaming partials do) is re-aggregated by summing them, so batch and stream
    share every report definition.
    """
    if "_n" in fact.columns and "_s" in fact.columns:
        return fact.groupBy(*keys).agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"))
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), money_sum(F.col("price")).alias("_s"))


def _totals():
    return [F.sum("_n").alias("_n"), F.sum("_s").alias("_s")]


def _year(d: str = "transaction_date"):
    return F.year(d).alias("year")


def _month(d: str = "transaction_date"):
    return F.month(d).alias("month")


# Each report is a fact-side partial aggregate (keys below) and a finish step
# that joins dimensions and computes the measures. Partials are additive, so a
# report over several fact parts is the finish of the union of their partials.
# In partials customers have packed keys.

def category_price_partial(fact: DataFrame) -> DataFrame:
    return _partial(fact, _year(), "article_id")


def category_price_finish(part: DataFrame, wh: Warehouse) -> DataFrame:
    cats = wh.dim_articles.select("article_id", F.col("index_group_name").alias("category"))
    agg = _partial(part, "year", "article_id").join(cats, "article_id").groupBy("year", "category").agg(*_totals())
    return agg.select(
        "year",
        "category",
        F.col("_n").cast("long").alias("num_transactions"),
        mean_price(F.col("_s"), F.col("_n")).alias("avg_unit_price"),
        revenue(F.col("_s")).alias("total_revenue"),
    ).orderBy(F.col("year").asc(), F.col("total_revenue").desc(), _unicode("category").asc())


def category_price_by_year(wh: Warehouse) -> DataFrame:
    """Sales count, mean unit price and revenue per (year, index group)."""
    return category_price_finish(category_price_partial(wh.fact), wh)


def top_articles_partial(fact: DataFrame) -> DataFrame:
    return _partial(fact, "article_id")


def top_articles_finish(part: DataFrame, wh: Warehouse, k: int = TOP_K) -> DataFrame:
    names = wh.dim_articles.select("article_id", "prod_name", "product_type_name", "index_group_name")
    ranked = _partial(part, "article_id").join(names, "article_id").select(
        "article_id",
        "prod_name",
        "product_type_name",
        "index_group_name",
        F.col("_n").cast("long").alias("times_purchased"),
        revenue(F.col("_s")).alias("total_revenue"),
        mean_price(F.col("_s"), F.col("_n")).alias("avg_price"),
    )
    return ranked.orderBy(F.col("times_purchased").desc(), F.col("article_id").asc()).limit(k)


def top_articles(wh: Warehouse, k: int = TOP_K) -> DataFrame:
    """The k articles with the most units sold; ties broken by article_id."""
    return top_articles_finish(top_articles_partial(wh.fact), wh, k)


def monthly_trend_partial(fact: DataFrame) -> DataFrame:
    return _partial(fact, _year(), _month(), packed("customer_id").alias("customer_id"))


def monthly_trend_finish(part: DataFrame, wh: Warehouse) -> DataFrame:
    """Buyers are counted from (month, customer) partial rows: one row per buyer-month."""
    per_buyer = _partial(part, "year", "month", "customer_id")
    agg = per_buyer.groupBy("year", "month").agg(*_totals(), F.count(F.lit(1)).alias("_buyers"))
    return agg.select(
        "year",
        "month",
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM").alias("month_name"),
        F.col("_n").cast("long").alias("num_transactions"),
        F.col("_buyers").cast("long").alias("unique_customers"),
        revenue(F.col("_s")).alias("total_revenue"),
        mean_price(F.col("_s"), F.col("_n")).alias("avg_price"),
    ).orderBy("year", "month")


def monthly_trend(wh: Warehouse) -> DataFrame:
    """Sales count, distinct buyers, revenue and mean price per month with sales."""
    return monthly_trend_finish(monthly_trend_partial(wh.fact), wh)


def customer_partial(fact: DataFrame) -> DataFrame:
    return _partial(fact, packed("customer_id").alias("customer_id"))


def lifetime_finish(part: DataFrame, wh: Warehouse) -> DataFrame:
    """Per buyer: units bought and lifetime value (2 decimals), with segment labels."""
    seg = wh.dim_customers.select(packed("customer_id").alias("customer_id"), "age_group", "club_member_status")
    return _partial(part, "customer_id").join(seg, "customer_id").select(
        unpacked("customer_id").alias("customer_id"),
        "age_group",
        "club_member_status",
        F.col("_n").cast("long").alias("total_purchases"),
        revenue(F.col("_s")).alias("lifetime_value"),
        F.col("_s").alias("_exact_value"),
    )


def customer_lifetime_summary(wh: Warehouse) -> DataFrame:
    """Per buyer: units bought and lifetime value, with segment labels."""
    return lifetime_finish(customer_partial(wh.fact), wh)


def segments_finish(part: DataFrame, wh: Warehouse) -> DataFrame:
    per_customer = lifetime_finish(part, wh)
    agg = per_customer.groupBy("age_group", "club_member_status").agg(
        F.count(F.lit(1)).alias("_buyers"),
        F.sum("total_purchases").alias("_n"),
        F.sum("_exact_value").alias("_s"),
    )
    return agg.select(
        "age_group",
        "club_member_status",
        F.col("_buyers").cast("long").alias("unique_customers"),
        F.col("_n").cast("long").alias("num_purchases"),
        revenue(F.col("_s")).alias("total_revenue"),
        mean_price(F.col("_s"), F.col("_n")).alias("avg_spend_per_purchase"),
    ).orderBy(F.col("total_revenue").desc(), "age_group", "club_member_status")


def customer_segments(wh: Warehouse) -> DataFrame:
    """Buyers, units, revenue and mean spend per (age band, club status)."""
    return segments_finish(customer_partial(wh.fact), wh)


def channel_partial(fact: DataFrame) -> DataFrame:
    return _partial(fact, "article_id", channel_label(F.col("sales_channel")).alias("channel_name"))


def channel_finish(part: DataFrame, wh: Warehouse) -> DataFrame:
    depts = wh.dim_articles.select("article_id", "department_name")
    agg = (
        _partial(part, "article_id", "channel_name")
        .join(depts, "article_id")
        .groupBy("department_name", "channel_name")
        .agg(*_totals())
    )
    return agg.select(
        "department_name",
        "channel_name",
        F.col("_n").cast("long").alias("num_transactions"),
        revenue(F.col("_s")).alias("total_revenue"),
        mean_price(F.col("_s"), F.col("_n")).alias("avg_price"),
    ).orderBy(_unicode("department_name").asc(), F.col("total_revenue").desc(), F.col("channel_name").asc())


def channel_by_department(wh: Warehouse) -> DataFrame:
    """Sales count, revenue and mean price per (department, channel), long form."""
    return channel_finish(channel_partial(wh.fact), wh)


def loyalty_from_summary(summary: DataFrame) -> DataFrame:
    """Per segment: buyers, mean units and mean lifetime value, repeat and loyal buyers."""
    agg = summary.groupBy("age_group", "club_member_status").agg(
        F.count(F.lit(1)).alias("_buyers"),
        F.sum("total_purchases").alias("_units"),
        F.sum("lifetime_value").alias("_value"),
        F.count_if(F.col("total_purchases") > F.lit(REPEAT_ABOVE)).alias("_repeat"),
        F.count_if(F.col("total_purchases") > F.lit(LOYAL_ABOVE)).alias("_loyal"),
    )
    return agg.select(
        "age_group",
        "club_member_status",
        F.col("_buyers").cast("long").alias("total_customers"),
        mean_2dp(F.col("_units"), F.col("_buyers")).alias("avg_purchases"),
        mean_2dp(F.col("_value"), F.col("_buyers")).alias("avg_lifetime_value"),
        F.col("_repeat").cast("long").alias("repeat_buyers"),
        F.col("_loyal").cast("long").alias("loyal_buyers"),
    ).orderBy(F.col("avg_lifetime_value").desc(), "age_group", "club_member_status")


def loyalty_finish(part: DataFrame, wh: Warehouse) -> DataFrame:
    return loyalty_from_summary(lifetime_finish(part, wh))


def customer_loyalty(wh: Warehouse) -> DataFrame:
    """The loyalty report over all stored sales."""
    return loyalty_finish(customer_partial(wh.fact), wh)


def customer_loyalty_for_year(wh: Warehouse, year: int = 2020) -> DataFrame:
    """The loyalty report over the sales of one calendar year only."""
    fact = wh.fact.where(
        (F.col("transaction_date") >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
        & (F.col("transaction_date") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))
    )
    return customer_loyalty(Warehouse(wh.dim_articles, wh.dim_customers, wh.dim_date, fact))


def daily_partial(fact: DataFrame) -> DataFrame:
    return _partial(fact, "transaction_date")


def daily_finish(part: DataFrame, wh: Warehouse) -> DataFrame:
    """Units sold and revenue per sale day."""
    agg = _partial(part, "transaction_date")
    return agg.select(
        "transaction_date",
        F.col("_n").cast("long").alias("num_transactions"),
        revenue(F.col("_s")).alias("total_revenue"),
    ).orderBy("transaction_date")


def daily_revenue(wh: Warehouse) -> DataFrame:
    """Units sold and revenue per sale day with sales."""
    return daily_finish(daily_partial(wh.fact), wh)


def lifetime_summary_columns(summary: DataFrame) -> DataFrame:
    """The public columns of the per-customer summary."""
    return summary.select(
        "customer_id", "age_group", "club_member_status", "total_purchases", "lifetime_value"
    )


# Report name -> (fact-side partial, finish), for jobs that combine fact parts.
PARTS = {
    "category_price_by_year": (category_price_partial, category_price_finish),
    "top_articles": (top_articles_partial, top_articles_finish),
    "monthly_trend": (monthly_trend_partial, monthly_trend_finish),
    "customer_segments": (customer_partial, segments_finish),
    "channel_by_department": (channel_partial, channel_finish),
    "customer_loyalty": (customer_partial, loyalty_finish),
    "daily_revenue": (daily_partial, daily_finish),
}


def all_reports(wh: Warehouse) -> dict[str, DataFrame]:
    """The six reports by name, in report order."""
    return {
        "category_price_by_year": category_price_by_year(wh),
        "top_articles": top_articles(wh),
        "monthly_trend": monthly_trend(wh),
        "customer_segments": customer_segments(wh),
        "channel_by_department": channel_by_department(wh),
        "customer_loyalty": customer_loyalty(wh),
    }


def report_reconciliation(wh: Warehouse) -> DataFrame:
    """Checks that the reports' counts agree with the fact and with each other.

    Each side is a one-row aggregate; they are stacked as (check, side, value)
    rows and folded per check, so no cross join is needed.
    """

    def side(df: DataFrame, check: str, which: str, value) -> DataFrame:
        return df.agg(value.cast("long").alias("value")).select(
            F.lit(check).alias("check_name"), F.lit(which).alias("side"), "value"
        )

    fact_rows = F.count(F.lit(1))
    cat = category_price_by_year(wh)
    mon = monthly_trend(wh)
    seg = customer_segments(wh)
    chan = channel_by_department(wh)
    loy = customer_loyalty(wh)
    parts = [
        side(cat, "category_price_by_year", "left", F.sum("num_transactions")),
        side(wh.fact, "category_price_by_year", "right", fact_rows),
        side(mon, "monthly_trend", "left", F.sum("num_transactions")),
        side(wh.fact, "monthly_trend", "right", fact_rows),
        side(seg, "customer_segments", "left", F.sum("num_purchases")),
        side(wh.fact, "customer_segments", "right", fact_rows),
        side(chan, "channel_by_department", "left", F.sum("num_transactions")),
        side(wh.fact, "channel_by_department", "right", fact_rows),
        side(seg, "segment_buyers", "left", F.sum("unique_customers")),
        side(loy, "segment_buyers", "right", F.sum("total_customers")),
        side(loy, "distinct_buyers", "left", F.sum("total_customers")),
        side(wh.fact, "distinct_buyers", "right", F.count_distinct("customer_id")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    folded = stacked.groupBy("check_name").agg(
        F.coalesce(F.max(F.when(F.col("side") == "left", F.col("value"))), F.lit(0)).alias("left_value"),
        F.coalesce(F.max(F.when(F.col("side") == "right", F.col("value"))), F.lit(0)).alias("right_value"),
    )
    return folded.select(
        "check_name",
        F.col("left_value").cast("long").alias("left_value"),
        F.col("right_value").cast("long").alias("right_value"),
        (F.col("left_value") == F.col("right_value")).alias("ok"),
    )
