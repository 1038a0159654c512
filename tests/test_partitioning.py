"""Results do not depend on how Spark partitions the work."""

from __future__ import annotations

from loomstar.plans import queries as q
from loomstar.plans.star import star_from_folder

from conftest import rows_of


def test_fact_ids_and_reports_independent_of_partitions(spark, odd):
    base_fact = rows_of(q.fact_sales_load(spark, odd).collect())
    base_loyalty = rows_of(q.customer_loyalty(spark, odd).collect())
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert rows_of(q.fact_sales_load(spark, odd).collect()) == base_fact
        assert rows_of(q.customer_loyalty(spark, odd).collect()) == base_loyalty
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_fact_ids_independent_of_block_size(spark, odd):
    wide = star_from_folder(spark, odd).fact.select("sale_id", "line_no")
    narrow = star_from_folder(spark, odd, block_rows=97).fact.select("sale_id", "line_no")
    assert rows_of(wide.collect()) == rows_of(narrow.collect())
