"""Approximate reports stay within their stated tolerance of the exact reports."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

from loomstar.operators import approx
from loomstar.plans import queries as q
from loomstar.plans import reports
from loomstar.plans.star import star_from_folder


def test_monthly_estimates_within_five_percent(spark, sf001):
    exact = {(r.year, r.month): r for r in q.monthly_trend(spark, sf001).collect()}
    est = {(r.year, r.month): r for r in q.monthly_unique_customers_approx(spark, sf001).collect()}
    assert set(est) == set(exact)
    for k, r in est.items():
        assert r.num_transactions == exact[k].num_transactions
        assert r.unique_customers_est >= 0
        assert abs(r.unique_customers_est - exact[k].unique_customers) <= 0.05 * exact[k].unique_customers


def test_segment_estimates_within_five_percent(spark, odd):
    exact = {(r.age_group, r.club_member_status): r for r in q.customer_segments(spark, odd).collect()}
    est = {(r.age_group, r.club_member_status): r for r in q.segment_unique_customers_approx(spark, odd).collect()}
    assert set(est) == set(exact)
    for k, r in est.items():
        assert r.num_purchases == exact[k].num_purchases
        assert abs(r.unique_customers_est - exact[k].unique_customers) <= 0.05 * exact[k].unique_customers


def test_top_articles_estimate_bounds(spark, sf001):
    counts = (
        q.fact_sales_load(spark, sf001).groupBy("article_id").count().collect()
    )
    exact = {r.article_id: r["count"] for r in counts}
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    got = {r.article_id: r.times_purchased_est for r in q.top_articles_approx(spark, sf001).collect()}
    assert len(got) == min(20, len(exact))
    for a, n in got.items():
        assert abs(n - exact[a]) <= 0.01 * exact[a]
        assert exact[a] >= 0.99 * twentieth
    for a, n in exact.items():
        if n > 1.01 * twentieth:
            assert a in got


def test_small_groups_are_exact(spark):
    """Groups of 1 to 20 buyers, one purchase by each and a second one by the first (made up)."""
    rows = [(n, f"c{n}-{i % n}", date(2020, n % 12 + 1, 1)) for n in range(1, 21) for i in range(n + 1)]
    fact = spark.createDataFrame(
        [(c, d.replace(year=2000 + n)) for n, c, d in rows], "customer_id string, transaction_date date"
    )
    found = approx.monthly_unique_customers(SimpleNamespace(fact=fact)).collect()
    assert [(r.year - 2000, r.num_transactions) for r in found] == [(n, n + 1) for n in range(1, 21)]
    assert all(r.unique_customers_est == r.year - 2000 for r in found)


def test_top_articles_equal_the_exact_report(spark, odd):
    wh = star_from_folder(spark, odd).warehouse()
    got = [(r.article_id, r.times_purchased_est) for r in approx.top_articles(wh).collect()]
    assert got == [(r.article_id, float(r.times_purchased)) for r in reports.top_articles(wh).collect()]
