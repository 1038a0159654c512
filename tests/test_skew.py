"""A best-selling article is dealt to several tasks, and joins give what plain joins give."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loomstar.operators.skew import FrequentKeys, frequent_keys, join_by_key
from loomstar.plans import queries as q
from loomstar.plans import reports
from loomstar.plans.star import star_from_folder


@pytest.fixture
def no_broadcast(spark):
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")
    before = {name: spark.conf.get(name, None) for name in names}
    for name in names:
        spark.conf.set(name, "false" if name.endswith("enabled") else "-1")
    yield
    for name, value in before.items():
        spark.conf.set(name, value) if value is not None else spark.conf.unset(name)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_join_deals_a_frequent_key(spark, no_broadcast, how):
    rows = spark.range(4000).select(
        F.col("id").alias("line_no"), F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 0, None).otherwise(F.col("id").cast("string")).alias("k")
    )
    table = spark.createDataFrame([("hot", 1), ("1", 2), ("2", 3), ("unused", 4)], "k string, v int")
    frequent = frequent_keys(rows, "k")
    assert frequent.keys == ("hot",) and frequent.pieces > 1
    joined = join_by_key(rows, table, "k", how, frequent)
    assert sorted(map(str, joined.collect())) == sorted(map(str, rows.join(table, "k", how).select(joined.columns).collect()))
    tasks = joined.where("k = 'hot'").select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > 1


def test_no_rows_have_no_frequent_keys(spark):
    assert frequent_keys(spark.createDataFrame([], "k string"), "k") == FrequentKeys()


def test_known_sales_deal_the_best_seller(spark, sf001, no_broadcast):
    sales = star_from_folder(spark, sf001).known_sales
    top = sales.groupBy("article_id").count().orderBy(F.desc("count")).first()
    per_task = sales.where(F.col("article_id") == top["article_id"]).groupBy(F.spark_partition_id()).count()
    assert per_task.agg(F.max("count")).first()[0] < 0.7 * top["count"]


@pytest.mark.parametrize("report", [reports.category_price_by_year, reports.top_articles, reports.channel_by_department], ids=lambda r: r.__name__)
def test_article_reports_add_up_before_they_look_up_articles(spark, sf0001, no_broadcast, report):
    plan = report(star_from_folder(spark, sf0001).article_reports())._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    first = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(article_id" in line)
    assert "HashAggregate" in lines[first + 1] and "sum" in lines[first + 1]


def test_one_scan_numbers_sales(spark, sf0001):
    """The written, numbered lines are read twice, the sources only once."""
    files = q.prepend_new_transactions(spark, sf0001).inputFiles()
    assert files and not any("transactions_train" in f for f in files)
    assert all("/sale_month=" in f for f in q.fact_sales_load(spark, sf0001).inputFiles())


def test_reports_equal_those_over_known_sales(spark, odd):
    star = star_from_folder(spark, odd)
    for report in (reports.category_price_by_year, reports.top_articles, reports.channel_by_department):
        assert report(star.article_reports()).collect() == report(star.warehouse()).collect()
