"""Jobs that load one table write it, and the lines they set aside, to the workspace."""

from __future__ import annotations

import os

import pytest

from loomstar.plans import queries as q
from loomstar.plans import reports
from loomstar.plans.star import star_from_folder


@pytest.mark.parametrize("kind", ["articles", "customers"])
def test_dimension_and_quarantine_are_written(spark, odd, kind):
    job = {"articles": q.dim_articles_load, "customers": q.dim_customers_load}[kind]
    star = star_from_folder(spark, odd)
    dimension, rejects = star._articles if kind == "articles" else star._customers
    loaded = job(spark, odd)
    table = os.path.dirname(loaded.inputFiles()[0])
    assert os.path.basename(table) == f"dim_{kind}"
    assert sorted(map(str, loaded.collect())) == sorted(map(str, dimension.collect()))
    quarantine = spark.read.parquet(os.path.join(os.path.dirname(table), f"quarantine_{kind}"))
    assert sorted(map(str, quarantine.collect())) == sorted(map(str, rejects.collect()))


def test_rejected_sales_are_written(spark, odd):
    files = q.transaction_rejects(spark, odd).inputFiles()
    assert files and all("/quarantine_sales/" in f for f in files)


def test_reports_are_files_with_a_header(spark, odd):
    report = q.monthly_trend(spark, odd)
    (file,) = report.inputFiles()
    assert spark.read.text(file).first()[0] == ",".join(report.columns)
    assert report.collect() == reports.monthly_trend(star_from_folder(spark, odd).warehouse()).collect()


def test_new_keys_are_appended_to_the_stored_dimension(spark, odd):
    table = q.append_new_customers(spark, odd)
    assert len({os.path.dirname(f) for f in table.inputFiles()}) == 1
    added = table.where("batch_id IS NOT NULL").count()
    assert added > 0 and table.count() == star_from_folder(spark, odd).dim_customers.count() + added
