"""A build moves each sale once, by line, and never by customer or article."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loomstar.functions.packing import packed, unpacked
from loomstar.operators import fact
from loomstar.operators.deliveries import keys_also_in
from loomstar.operators.fact import absent_keys, with_absent_flags, with_key_flags
from loomstar.operators.cleaning import typed_transactions
from loomstar.plans import queries as q
from loomstar.plans.warehouse import store_sales
from loomstar.sources.csv_files import read_csv_source
from loomstar.sources.warehouse_store import WarehouseStore


@pytest.fixture
def keyed(spark):
    sales = spark.createDataFrame(
        [(1, "c1", "a1"), (2, "c1", "a9"), (3, "c9", "a1"), (4, None, "a1"), (5, "c1", None), (5, "c9", "a9")],
        "line_no bigint, customer_id string, article_id string",
    )
    return sales, spark.createDataFrame([("a1",)], "article_id string"), spark.createDataFrame([("c1",)], "customer_id string")


@pytest.mark.parametrize("most", [1_000_000, 0])
def test_absent_keys_flag_sales_as_the_dimensions_do(keyed, monkeypatch, most):
    monkeypatch.setattr(fact, "BROADCAST_KEYS", most)
    sales, articles, customers = keyed
    flagged = with_absent_flags(sales, absent_keys(sales, articles, "article_id"), absent_keys(sales, customers, "customer_id"))
    expected = with_key_flags(sales, articles, customers).select(flagged.columns)
    assert sorted(map(str, flagged.collect())) == sorted(map(str, expected.collect()))


def test_keys_are_looked_up_as_bytes(spark):
    texts = ["00ff" * 16, "00FF" * 16, "0ff", "", "ab ", "é", None]
    sales = spark.createDataFrame([(t,) for t in texts * 2], "customer_id string")
    customers = spark.createDataFrame([("0ff",), ("00ff",)], "customer_id string")
    absent, present = absent_keys(sales, customers, "customer_id"), keys_also_in(customers, sales, "customer_id")
    assert sorted(r[0] for r in absent.collect()) == sorted(t for t in texts if t not in ("0ff", None))
    assert [r[0] for r in present.collect()] == ["0ff"]
    for keys in (absent, present):
        assert "unhex" in keys._jdf.queryExecution().optimizedPlan().toString()


def test_sales_stay_in_place_while_keys_are_looked_up(spark, keyed):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sales, articles, customers = keyed
        plan = with_absent_flags(sales, articles, customers)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange hashpartitioning" not in plan


def test_packed_keys_are_shorter_and_give_the_text_back(spark):
    texts = ["00ff" * 16, "00FF", "0ff", "", "nan", "ab ", "é", "01", "\x01", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", packed("t").alias("p"), unpacked(packed("t")).alias("u"))
    got = rows.withColumn("size", F.length("p")).collect()
    assert [r["u"] for r in got] == texts
    assert got[0]["size"] == 33 and len({bytes(r["p"]) for r in got[:-1]}) == len(texts) - 1


@pytest.mark.parametrize("job", [q.sales_enriched, q.report_reconciliation], ids=lambda j: j.__name__)
def test_reports_and_enriched_sales_read_the_stored_fact(spark, sf0001, job):
    files = job(spark, sf0001).inputFiles()
    assert any("/fact_sales/" in f for f in files) and not any("transactions_train" in f for f in files)


def test_text_lines_are_numbered_where_they_are(spark, tmp_path):
    spark.range(100, numPartitions=4).selectExpr("cast(id as string) AS a").write.option("header", "true").csv(f"{tmp_path}/lines")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = read_csv_source(spark, f"{tmp_path}/lines")
        plan = lines._jdf.queryExecution().executedPlan().toString()
        numbers = sorted(r["line_no"] for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and numbers == list(range(1, 101))


@pytest.fixture
def sold(spark):
    """Sales lines with gaps in their numbers, two months, and a whole block of lines without a date."""
    rows = [(n, None if 8 <= n < 12 else f"2020-0{1 + n % 2}-03", "c9" if n == 5 else "c1", "0000000001", "1.5", "2") for n in range(20) if n != 14]
    sales = spark.createDataFrame(rows, "line_no bigint, t_dat string, customer_id string, article_id string, price string, sales_channel_rcd string")
    return typed_transactions(sales), spark.createDataFrame([("0000000001",)], "article_id string"), spark.createDataFrame([("c1",)], "customer_id string")


def test_sales_are_numbered_without_gaps_over_many_files(spark, sold, tmp_path):
    store = WarehouseStore(spark, str(tmp_path))
    counts = store_sales(store, "a", *sold, file_lines=4)
    fact = store.read("fact_sales", ["a"])
    stored = [n for n in range(20) if n not in (5, 8, 9, 10, 11, 14)]
    assert [(r["sale_id"], r["line_no"]) for r in fact.orderBy("line_no").collect()] == list(enumerate(stored, 1))
    assert counts == {None: 14, "unknown_customer": 1, "bad_date": 4}
    assert len(fact.inputFiles()) <= 2 * 5


def test_a_build_moves_each_sale_once(spark, sold, tmp_path, monkeypatch):
    plans = []

    def seen(method):
        def keep(store, *args, **options):
            rows = next(a for a in args if hasattr(a, "columns"))
            if "transaction_date" in rows.columns:
                plans.append(rows._jdf.queryExecution().executedPlan().toString())
            return method(store, *args, **options)

        return keep

    for name in ("write", "stage"):
        monkeypatch.setattr(WarehouseStore, name, seen(getattr(WarehouseStore, name)))
    store_sales(WarehouseStore(spark, str(tmp_path)), "a", *sold)
    assert sum(plan.count("Exchange hashpartitioning") for plan in plans) == 1
