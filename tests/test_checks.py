"""Checks find planted violations, and the build's counting laws hold."""

from __future__ import annotations

from loomstar.operators import checks
from loomstar.operators.cleaning import clean_customers, clean_transactions, typed_transactions
from loomstar.plans import queries as q
from loomstar.sources.tables import (
    ARTICLE_COLUMNS,
    CUSTOMER_COLUMNS,
    TRANSACTION_COLUMNS,
    conform,
)


def _frame(spark, columns, rows):
    schema = ", ".join(f"{c} string" for c in columns) + ", line_no long"
    full = [tuple(r.get(c) for c in columns) + (i + 1,) for i, r in enumerate(rows)]
    return conform(spark.createDataFrame(full, schema), columns)


def test_length_and_range_violations_are_found(spark):
    # Made-up rows with an over-long name, an out-of-range code and an overflowing price.
    arts = _frame(
        spark,
        ARTICLE_COLUMNS,
        [
            {"article_id": "1", "prod_name": "x" * 256, "department_no": "3000000000"},
            {"article_id": "2", "prod_name": "ok", "colour_group_code": "c" * 11},
        ],
    )
    custs = _frame(spark, CUSTOMER_COLUMNS, [{"customer_id": "k" * 81}])
    sales = _frame(
        spark,
        TRANSACTION_COLUMNS,
        [
            {"t_dat": "2020-01-01", "customer_id": "c", "article_id": "1", "price": "1000000", "sales_channel_rcd": "9999999999"},
            {"t_dat": "2020-01-01", "customer_id": "c", "article_id": "1", "price": "999999.99995"},
            {"t_dat": "2020-01-01", "customer_id": "c", "article_id": "1", "price": "999999.99994"},
            {"t_dat": "2020-01-01", "customer_id": "k" * 90, "article_id": "7" * 21, "price": "-12345678.25", "sales_channel_rcd": "1e20"},
            {"t_dat": "2020-01-01", "customer_id": "c", "article_id": "1", "price": "1e999"},
        ],
    )
    got = {
        (r.table_name, r.line_no, r.column_name, r.problem, r.value)
        for r in checks.length_range_check(arts, clean_customers(custs), typed_transactions(sales)).collect()
    }
    assert got == {
        ("articles", 1, "prod_name", "too_long", "x" * 256),
        ("articles", 1, "department_no", "out_of_range", "3000000000"),
        ("articles", 2, "colour_group_code", "too_long", "c" * 11),
        ("customers", 1, "customer_id", "too_long", "k" * 81),
        ("transactions", 1, "price", "out_of_range", "1000000"),
        ("transactions", 1, "sales_channel", "out_of_range", "9999999999"),
        ("transactions", 2, "price", "out_of_range", "999999.99995"),
        ("transactions", 4, "customer_id", "too_long", "k" * 90),
        ("transactions", 4, "article_id", "too_long", "7" * 21),
        ("transactions", 4, "price", "out_of_range", "-12345678.25"),
        ("transactions", 4, "sales_channel", "out_of_range", "1" + "0" * 20),
    }


def test_infinite_numbers_count_as_missing(spark):
    # Made-up rows with numbers too large for a double.
    custs = clean_customers(_frame(spark, CUSTOMER_COLUMNS, [{"customer_id": "c", "age": "1e999", "fn": "-1e999"}])).first()
    assert (custs.age, custs.fn, custs.age_group) == (None, None, "Unknown")
    sale = {"t_dat": "2020-01-01", "customer_id": "c", "article_id": "1"}
    sales = _frame(spark, TRANSACTION_COLUMNS, [{**sale, "price": "1e400"}, {**sale, "price": "1", "sales_channel_rcd": "1e400"}])
    assert [(r.line_no, r.sales_channel) for r in clean_transactions(sales).collect()] == [(2, None)]
    no_keys = spark.createDataFrame([], "article_id string, customer_id string")
    rejects = checks.transaction_rejects(typed_transactions(sales), no_keys, no_keys)
    assert {r.line_no: r.reason for r in rejects.collect()} == {1: "bad_price", 2: "unknown_customer"}


def test_primary_key_problems(spark, odd):
    rows = q.primary_key_check(spark, odd).collect()
    for r in rows:
        if r.problem == "null_key":
            assert r.key_value is None and r.kept_line_no is None and r.row_count > 0
        else:
            assert r.row_count > 1 and r.kept_line_no is not None


def test_rejects_and_fact_partition_the_raw_lines(spark, odd):
    raw = spark.read.parquet(f"{odd}/transactions_train.parquet").count()
    rejects = q.transaction_rejects(spark, odd)
    fact = q.fact_sales_load(spark, odd).count()
    assert rejects.count() + fact == raw
    assert rejects.select("line_no").distinct().count() == rejects.count()


def test_stage_count_laws(spark, odd):
    counts = {(r.table_name, r.stage): r.row_count for r in q.load_stage_counts(spark, odd).collect()}
    for t in ("articles", "customers"):
        assert counts[(t, "read")] == counts[(t, "quarantined")] + counts[(t, "duplicate")] + counts[(t, "stored")]
    assert counts[("transactions", "clean")] == (
        counts[("transactions", "orphan")] + counts[("transactions", "quarantined")] + counts[("transactions", "stored")]
    )
    assert counts[("transactions", "stored")] == q.fact_sales_load(spark, odd).count()


def test_reconciliation_holds(spark, odd):
    assert all(r.ok for r in q.report_reconciliation(spark, odd).collect())


def test_source_profile_counts(spark, odd):
    rows = {(r.table_name, r.column_name): r for r in q.source_quality_profile(spark, odd).collect()}
    assert rows[("customers", "FN")].unparsable_count is not None
    assert rows[("articles", "prod_name")].unparsable_count is None
    t = rows[("transactions_train", "t_dat")]
    assert t.row_count >= t.null_count + t.unparsable_count
