"""Deliveries that reach the warehouse one after another. The added rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loomstar.plans import queries, warehouse
from loomstar.sources.store import new_run_folder
from loomstar.streaming.ingest import StreamPaths, added_keys, ingest_dimensions

LINEAGE = "batch_id long, arrived_at timestamp, line_no long"


def test_sales_wait_for_their_article(spark, sf0001):
    """A sale delivered before its article stays rejected, whatever the order of the loads."""
    store = queries._built(spark, sf0001).store
    first, second = dt.datetime(2021, 7, 1), dt.datetime(2021, 7, 2)
    customer = store.current().dim_customers.first().customer_id
    articles = spark.createDataFrame([(2, second, 1, "0999999999")], f"{LINEAGE}, article_id string")
    articles = queries.raw_articles(spark, sf0001).limit(0).unionByName(articles, allowMissingColumns=True)
    customers = queries.raw_customers(spark, sf0001, "customer_updates").limit(0)
    sale = lambda batch, at: spark.createDataFrame(
        [(batch, at, 1, "2021-07-01", customer, "0999999999", "0.5", "1")],
        f"{LINEAGE}, t_dat string, customer_id string, article_id string, price string, sales_channel_rcd string",
    )
    warehouse.apply_deliveries(store, articles, customers, sale(2, second))
    warehouse.apply_deliveries(store, articles, customers, sale(1, first))
    assert [r.batch_id for r in warehouse.appended_sales(store).collect()] == [2]


def test_tables_that_are_folders_and_grow(spark, sf0001):
    folder = new_run_folder(spark, "deliveries")
    for table in ("articles", "customers", "article_updates", "customer_updates"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(2).write.parquet(f"{folder}/{table}.parquet")
    star = queries.build_star(queries.raw_articles(spark, folder), queries.raw_customers(spark, folder), None)
    store = warehouse.build_dimensions(spark, star, f"{folder}/warehouse")
    paths = StreamPaths(f"{folder}/stream")
    ingest_dimensions(spark, folder, store, paths)
    before = added_keys(store).count()
    later = spark.read.parquet(f"{folder}/article_updates.parquet").limit(1).select(
        *(
            F.lit("0888888888").alias(c) if c == "article_id" else F.lit(77).cast("long").alias(c) if c == "batch_id" else F.col(c)
            for c in spark.read.parquet(f"{folder}/article_updates.parquet").columns
        )
    )
    later.write.mode("append").parquet(f"{folder}/article_updates.parquet")
    ingest_dimensions(spark, folder, store, paths)
    assert before > 0 and added_keys(store).count() == before + 1
