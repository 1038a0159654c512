"""Jobs run in a folder that holds only the tables they read."""

from __future__ import annotations

import os

import pytest

from loomstar.plans import queries as q

NEEDED = {
    q.dim_articles_load: ["articles"],
    q.dim_customers_load: ["customers"],
    q.dim_date_build: ["transactions_train"],
    q.primary_key_check: ["articles", "customers"],
    q.append_new_articles: ["articles", "article_updates"],
    q.append_new_customers: ["customers", "customer_updates"],
    q.late_arrival_profile: ["transaction_batches"],
    q.prepend_new_transactions: ["transactions_train", "transaction_batches"],
}


@pytest.mark.parametrize("job", NEEDED, ids=lambda j: j.__name__)
def test_other_tables_may_be_absent(spark, odd, tmp_path, job):
    for table in NEEDED[job]:
        os.symlink(os.path.join(odd, f"{table}.parquet"), tmp_path / f"{table}.parquet")
    assert not job(spark, str(tmp_path)).isEmpty()
