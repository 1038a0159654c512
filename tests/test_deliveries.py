"""Deliveries: idempotent appends, restartable incremental load, streaming = batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loomstar.operators import deliveries
from loomstar.operators.cleaning import CUSTOMER_CLEAN_COLUMNS
from loomstar.plans import queries as q
from loomstar.plans import warehouse
from loomstar.plans.star import star_from_folder
from loomstar.sources.store import new_run_folder
from loomstar.sources.tables import ARTICLE_COLUMNS, raw_articles, raw_customers, raw_transactions
from loomstar.streaming.ingest import StreamPaths, appended_rows, ingest_deliveries


def _deliveries(spark, folder):
    return (
        raw_articles(spark, folder, "article_updates"),
        raw_customers(spark, folder, "customer_updates"),
        raw_transactions(spark, folder, "transaction_batches"),
    )


def test_appends_are_idempotent(spark, sf001):
    star = star_from_folder(spark, sf001)
    arts, custs, _ = _deliveries(spark, sf001)
    once = deliveries.appended_dimension(star.dim_articles, deliveries.added_articles(star.dim_articles, arts), ARTICLE_COLUMNS)
    twice = deliveries.appended_dimension(
        star.dim_articles, deliveries.added_articles(star.dim_articles, arts.unionByName(arts)), ARTICLE_COLUMNS
    )
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.select("article_id").distinct().count() == once.count()
    added = deliveries.added_customers(star.dim_customers, custs)
    assert added.join(star.dim_customers, "customer_id", "left_semi").count() == 0
    cust_dim = deliveries.appended_dimension(star.dim_customers, added, CUSTOMER_CLEAN_COLUMNS)
    assert cust_dim.where(F.col("batch_id").isNull()).count() == star.dim_customers.count()


@pytest.fixture(scope="module")
def applied(spark, sf001):
    star = star_from_folder(spark, sf001)
    built = warehouse.build_warehouse(spark, star, new_run_folder(spark, "test-warehouse"))
    first = warehouse.apply_deliveries(built.store, *_deliveries(spark, sf001))
    return built, first


def test_incremental_load_is_gapless_and_restartable(spark, sf001, applied):
    built, first = applied
    assert first is not None
    before = sorted(map(tuple, warehouse.appended_sales(built.store).collect()), key=str)
    # A rerun finds nothing pending and commits nothing.
    assert warehouse.apply_deliveries(built.store, *_deliveries(spark, sf001)) is None
    after = sorted(map(tuple, warehouse.appended_sales(built.store).collect()), key=str)
    assert before == after
    ids = sorted(r[0] for r in before)
    base = built.store.read("fact_sales", [built.store.state().build]).count()
    assert ids == list(range(base + 1, base + 1 + len(ids)))
    keys = warehouse.appended_sales(built.store).groupBy("batch_id", "line_no").count()
    assert keys.where("count > 1").count() == 0


def test_uncommitted_load_is_invisible(spark, sf001, applied):
    built, _ = applied
    store = built.store
    state = store.state()
    # Simulate a crash after writing a load but before committing it.
    stray = store.new_load_id("increment")
    store.write("fact_sales", store.read("fact_sales", [state.build]).limit(5), stray, partition_by=("sale_month",))
    assert store.state().loads == state.loads
    assert store.current().fact.count() == store.read("fact_sales", state.loads).count()


def test_stream_ingest_equals_batch_and_survives_restart(spark, sf001, applied):
    built, _ = applied
    star = star_from_folder(spark, sf001)
    streamed = warehouse.build_warehouse(spark, star, new_run_folder(spark, "test-stream"))
    paths = StreamPaths(f"{streamed.store.root}/stream")
    ingest_deliveries(spark, sf001, streamed.store, paths)
    ingest_deliveries(spark, sf001, streamed.store, paths)  # a restart over the same checkpoints
    got = sorted(map(tuple, appended_rows(streamed.store).collect()), key=str)
    want = sorted(map(tuple, warehouse.appended_sales(built.store).collect()), key=str)
    assert got == want


def test_stream_report_equals_batch_report_over_extended_warehouse(spark, sf001, applied):
    built, _ = applied
    from loomstar.plans import reports

    want = sorted(map(tuple, reports.monthly_trend(built.store.current()).collect()))
    got = sorted(map(tuple, q.stream_monthly_trend(spark, sf001).collect()))
    assert got == want


def test_orphans_resolved_are_foreign_key_rows(spark, sf001):
    got = q.orphan_resolution(spark, sf001)
    fk = q.foreign_key_check(spark, sf001)
    assert got.join(fk, "line_no", "left_anti").count() == 0


def test_delivery_audit_balances(spark, sf001):
    rows = q.delivery_audit(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.sales_loaded + r.sales_rejected == r.sale_rows
        assert r.copies >= 1


def test_late_arrival_law(spark, sf001):
    for r in q.late_arrival_profile(spark, sf001).collect():
        assert r.sale_rows == r.undated + r.on_time + r.late + r.future


def test_dimension_stream_equals_batch_appends(spark, sf001):
    got = {(r.table_name, r.key_value, r.batch_id) for r in q.stream_dimension_upserts(spark, sf001).collect()}
    arts = q.append_new_articles(spark, sf001).where("batch_id IS NOT NULL").collect()
    custs = q.append_new_customers(spark, sf001).where("batch_id IS NOT NULL").collect()
    want = {("articles", r.article_id, r.batch_id) for r in arts} | {
        ("customers", r.customer_id, r.batch_id) for r in custs
    }
    assert got == want


def test_refresh_counts_agree_with_appends_and_prepend(spark, sf001):
    counts = {(r.table_name, r.stage): r.row_count for r in q.new_data_refresh(spark, sf001).collect()}
    assert counts[("transactions", "read")] == q.prepend_new_transactions(spark, sf001).count()
    assert counts[("articles", "stored")] == q.append_new_articles(spark, sf001).count()
    assert counts[("customers", "stored")] == q.append_new_customers(spark, sf001).count()
    for t in ("articles", "customers"):
        assert counts[(t, "read")] == counts[(t, "quarantined")] + counts[(t, "duplicate")] + counts[(t, "stored")]
    assert counts[("transactions", "clean")] == (
        counts[("transactions", "orphan")] + counts[("transactions", "quarantined")] + counts[("transactions", "stored")]
    )
    # Every delivered sale whose keys arrive in any delivery is loaded by the rebuild,
    # so it stores at least as many sales as the build plus the incremental load.
    built = {(r.table_name, r.stage): r.row_count for r in q.warehouse_build(spark, sf001).collect()}
    appended = q.incremental_fact_append(spark, sf001).count()
    assert counts[("transactions", "stored")] >= built[("transactions", "stored")] + appended
