"""Each job compared with its reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from loomstar.plans import queries as q
from loomstar.plans import reference_sql as ref

from conftest import rows_of

TABLES = (
    "articles",
    "customers",
    "transactions_train",
    "article_updates",
    "customer_updates",
    "transaction_batches",
)

CASES = {
    "clean_transactions": (q.clean_transactions, ref.CLEAN_TRANSACTIONS),
    "dim_articles_load": (q.dim_articles_load, ref.DIM_ARTICLES),
    "dim_customers_load": (q.dim_customers_load, ref.DIM_CUSTOMERS),
    "dim_date_build": (q.dim_date_build, ref.DIM_DATE),
    "fact_sales_load": (q.fact_sales_load, ref.FACT_SALES),
    "category_price_by_year": (q.category_price_by_year, ref.CATEGORY_PRICE_BY_YEAR),
    "top_articles": (q.top_articles, ref.TOP_ARTICLES),
    "monthly_trend": (q.monthly_trend, ref.MONTHLY_TREND),
    "customer_segments": (q.customer_segments, ref.CUSTOMER_SEGMENTS),
    "channel_by_department": (q.channel_by_department, ref.CHANNEL_BY_DEPARTMENT),
    "customer_lifetime_summary": (q.customer_lifetime_summary, ref.CUSTOMER_LIFETIME_SUMMARY),
    "segment_trend": (q.segment_trend, ref.SEGMENT_TREND),
    "basket_size_by_channel": (q.basket_size_by_channel, ref.BASKET_SIZE_BY_CHANNEL),
    "cohort_retention": (q.cohort_retention, ref.COHORT_RETENTION),
    "bought_together": (q.bought_together, ref.BOUGHT_TOGETHER),
    "customer_loyalty": (q.customer_loyalty, ref.CUSTOMER_LOYALTY),
    "customer_loyalty_for_year": (q.customer_loyalty_for_year, ref.CUSTOMER_LOYALTY_2020),
    "foreign_key_check": (q.foreign_key_check, ref.FOREIGN_KEY_CHECK),
    "transaction_rejects": (q.transaction_rejects, ref.TRANSACTION_REJECTS),
    "transactions_head_sample": (q.transactions_head_sample, ref.TRANSACTIONS_HEAD_SAMPLE),
    "primary_key_check": (q.primary_key_check, ref.PRIMARY_KEY_CHECK),
    "load_stage_counts": (q.load_stage_counts, ref.LOAD_STAGE_COUNTS),
    "late_arrival_profile": (q.late_arrival_profile, ref.LATE_ARRIVAL_PROFILE),
    "prepend_new_transactions": (q.prepend_new_transactions, ref.PREPEND_NEW_TRANSACTIONS),
    "append_new_customers": (q.append_new_customers, ref.APPEND_NEW_CUSTOMERS),
    "source_quality_profile": (q.source_quality_profile, ref.SOURCE_QUALITY_PROFILE),
}


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


def test_stored_stage_counts_match_lazy_ones(spark, odd):
    stored = rows_of(q.warehouse_build(spark, odd).collect())
    assert stored == rows_of(q.load_stage_counts(spark, odd).collect())


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    got = rows_of(job(spark, folder).collect())
    want = rows_of(duck(folder, sql))
    assert len(got) == len(want)
    assert got == want
