"""A warehouse kept between runs: scheduled runs, reports replaced in place, quarantine retried."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loomstar.plans import queries as q
from loomstar.plans import reports, warehouse
from loomstar.plans.star import build_star
from loomstar.sources.sinks import ReportFolder
from loomstar.sources.tables import ARTICLE_COLUMNS, CUSTOMER_COLUMNS, TRANSACTION_COLUMNS, conform

TABLES = ("dim_articles", "dim_customers", "dim_date", "fact_sales", "quarantine_sales", "quarantine_articles", "quarantine_customers")


def contents(store, but=("load_id",)):
    loads = store.state().loads
    found = {}
    for table in TABLES:
        rows = store.read(table, loads)
        found[table] = sorted(map(str, rows.select(*[c for c in rows.columns if c not in but]).collect()))
    return found


@pytest.fixture(scope="module")
def first_run(spark, odd, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lasting"))
    rows = q.warehouse_scheduled_run(spark, odd, f"{root}/warehouse", f"{root}/reports").collect()
    return root, {r.object_name: (r.rows_before, r.rows_after) for r in rows}


def test_first_run_builds_and_applies_everything(spark, odd, first_run):
    root, sizes = first_run
    assert set(sizes) == {"dim_articles", "dim_customers", "dim_date", "fact_sales", *reports.REPORT_NAMES}
    assert sizes["fact_sales"][0] == q.fact_sales_load(spark, odd).count()
    assert sizes["fact_sales"][1] - sizes["fact_sales"][0] == q.incremental_fact_append(spark, odd).count() > 0
    assert spark.sql("SELECT count(*) FROM sales_enriched WHERE channel_name IS NOT NULL").first()[0] == sizes["fact_sales"][1]


def test_a_second_run_changes_nothing(spark, odd, first_run):
    root, sizes = first_run
    store = warehouse.WarehouseStore(spark, f"{root}/warehouse")
    state, export = store.state(), ReportFolder(spark, f"{root}/reports").exported()
    again = q.warehouse_scheduled_run(spark, odd, f"{root}/warehouse", f"{root}/reports").collect()
    assert {r.object_name: (r.rows_before, r.rows_after) for r in again} == {n: (after, after) for n, (_, after) in sizes.items()}
    assert store.state() == state
    assert ReportFolder(spark, f"{root}/reports").exported() == export


@pytest.fixture
def shop(spark):
    """A made-up shop: its star and three deliveries, of which the later ones bring keys that earlier sales lacked."""
    day = dt.datetime(2021, 7, 1)

    def raw(columns, rows, lines="line_no long"):
        names = [c.split()[0] for c in lines.split(", ")]
        schema = ", ".join([lines, *(f"{c} string" for c in columns)])
        return conform(spark.createDataFrame([tuple(r.get(c) for c in [*names, *columns]) for r in rows], schema), columns)

    def sale(line_no, customer, article, price="1.5", **more):
        return {"line_no": line_no, "t_dat": "2021-06-30", "customer_id": customer, "article_id": article, "price": price, **more}

    history = build_star(
        raw(ARTICLE_COLUMNS, [{"line_no": 1, "article_id": "1"}]),
        raw(CUSTOMER_COLUMNS, [{"line_no": 1, "customer_id": "c1"}]),
        raw(TRANSACTION_COLUMNS, [sale(5, "c1", "1"), sale(6, "c2", "1"), sale(7, "c1", "3"), sale(8, "c2", "1"), sale(9, "gone", "1"), sale(10, "c2", "2", "1000000")]),
    )
    lines = "batch_id long, arrived_at timestamp, line_no long"
    batch = lambda n, row: {"batch_id": n, "arrived_at": day + dt.timedelta(days=10 - n), **row}
    deliveries = (
        raw(ARTICLE_COLUMNS, [batch(1, {"line_no": 1, "article_id": "3"}), batch(2, {"line_no": 1, "article_id": "2"}), batch(2, {"line_no": 2})], lines),
        raw(CUSTOMER_COLUMNS, [batch(2, {"line_no": 1, "customer_id": "c2"})] * 2, lines),
        raw(TRANSACTION_COLUMNS, [batch(3, sale(2, "c2", "2")), batch(3, sale(1, "c1", "3")), batch(3, sale(3, "c1", "1")), batch(2, sale(1, "c2", "3")), batch(2, sale(1, "c2", "3")), batch(1, sale(1, "c2", "2"))], lines),
    )
    return history, deliveries


def test_several_runs_end_like_one(spark, shop, tmp_path):
    star, deliveries = shop
    stores = [warehouse.WarehouseStore(spark, str(tmp_path / name)) for name in ("one", "several")]
    warehouse.scheduled_run(stores[0], star, deliveries, f"{stores[0].root}/reports")
    for least in (2, 1):  # deliveries 3 and 2 arrive first
        tables = [t.where(F.col("batch_id") >= least) for t in deliveries]
        warehouse.scheduled_run(stores[1], star, tables, f"{stores[1].root}/reports")
    assert [len(store.state().increments) for store in stores] == [1, 2]
    assert contents(stores[0]) == contents(stores[1])
    ours, theirs = (ReportFolder(spark, f"{store.root}/reports") for store in stores)
    for name in reports.REPORT_NAMES:
        assert ours.read(name).collect() == theirs.read(name).collect()


def test_an_export_that_dies_leaves_the_former_reports(spark, tmp_path):
    folder = ReportFolder(spark, str(tmp_path))
    one = spark.createDataFrame([(1,)], "n int")
    folder.replace({"a": one, "b": one}, "load-1")
    broken = one.select(F.raise_error(F.lit("made up for the test")).cast("int").alias("n"))
    with pytest.raises(Exception, match="made up for the test"):
        folder.replace({"a": one.union(one), "b": broken}, "load-2")
    assert folder.exported()[1:] == ("load-1", {"a": 1, "b": 1}) and folder.read("a").count() == 1
    folder.replace({"a": one.union(one), "b": one}, "load-3")
    assert folder.exported()[1:] == ("load-3", {"a": 2, "b": 1}) and folder.read("a").count() == 2


def test_quarantined_sales_load_once_their_keys_arrive(spark, shop, tmp_path):
    star, deliveries = shop
    store = warehouse.WarehouseStore(spark, str(tmp_path))
    warehouse.build_warehouse(spark, star, store.root)
    warehouse.apply_pending(store, *deliveries)
    stored = store.current().fact
    assert {(r.sale_id, r.batch_id, r.line_no) for r in stored.collect()} == {(1, None, 5), (2, 3, 3), (3, 1, 1)}
    # History first, then deliveries as they arrived; a sale of an unknown customer and a price too large stay.
    loaded = [(4, None, 6), (5, None, 7), (6, None, 8), (7, 3, 1), (8, 3, 2), (9, 2, 1)]
    assert sorted((r.sale_id, r.batch_id, r.line_no) for r in warehouse.retry_quarantine(store).collect()) == loaded
    assert store.current().fact.count() == 9
    assert {(r.line_no, r.reason) for r in store.quarantined_sales().collect()} == {(9, "unknown_customer"), (10, "unknown_customer")}
    assert warehouse.retry_quarantine(store).count() == 0
    summary = {tuple(r) for r in warehouse.quarantine_summary(store).collect()}
    assert summary == {(None, "transactions", "unknown_customer", 2), (2, "articles", "missing_key", 1)}


def test_quarantine_summary_agrees_with_other_jobs(spark, odd):
    rows = q.quarantine_summary(spark, odd).collect()
    keys = [(r.batch_id, r.table_name, r.reason) for r in rows]
    assert len(set(keys)) == len(keys) and all(r.line_count > 0 for r in rows)
    per_delivery = {}
    for r in rows:
        if r.table_name == "transactions":
            per_delivery[r.batch_id] = per_delivery.get(r.batch_id, 0) + r.line_count
    assert per_delivery.pop(None) == q.transaction_rejects(spark, odd).count()
    audit = {r.batch_id: r.sales_rejected for r in q.delivery_audit(spark, odd).collect() if r.sales_rejected}
    assert per_delivery == audit
    counts = {(r.table_name, r.stage): r.row_count for r in q.load_stage_counts(spark, odd).collect()}
    for table in ("articles", "customers"):
        assert sum(r.line_count for r in rows if r.table_name == table and r.batch_id is None) == counts[(table, "quarantined")]
