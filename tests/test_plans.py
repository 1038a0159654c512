"""Plan shape: no Python in any job, no single-partition window over the fact."""

from __future__ import annotations

import pytest

from loomstar.operators import checks
from loomstar.plans import queries as q
from loomstar.plans import reports
from loomstar.plans.star import star_from_folder


def sales_rejects(spark, folder):
    """The plan that transaction_rejects writes."""
    star = star_from_folder(spark, folder)
    return checks.transaction_rejects(star.typed_sales, star.dim_articles, star.dim_customers)


def fact_ids(spark, folder):
    return star_from_folder(spark, folder).fact


def every_report(name):
    def job(spark, folder):
        star = star_from_folder(spark, folder)
        return getattr(reports, name)(star.warehouse())

    job.__name__ = name
    return job


LAZY_JOBS = [
    q.clean_transactions,
    fact_ids,
    *map(every_report, reports.REPORT_NAMES),
    q.sales_enriched,
    sales_rejects,
    q.load_stage_counts,
    q.prepend_new_transactions,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_sale_id_window_is_partitioned(spark, sf0001):
    plan = _plan(fact_ids(spark, sf0001))
    for line in plan.splitlines():
        if "Window [row_number()" in line:
            assert "_block_0" in line
