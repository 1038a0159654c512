"""Gapless numbering and source order, against brute-force Python orderings.

The sales rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from loomstar.operators.deliveries import in_arrival_order, in_front_of_history, prepend_transactions
from loomstar.operators.ordering import number_rows, position_block


def test_number_rows_is_gapless_in_order_across_blocks_and_partitions(spark):
    positions = random.Random(7).sample(range(1, 100_000), 3000)
    df = spark.createDataFrame([(p,) for p in positions], "line_no long").repartition(7)
    out = number_rows(
        df, order=[F.col("line_no").asc()], blocks=[(position_block("line_no", 512), True)], name="rid"
    ).collect()
    got = sorted((r.line_no, r.rid) for r in out)
    assert [rid for _, rid in got] == list(range(1, len(positions) + 1))


def test_number_rows_descending_block_keys(spark):
    rows = [(g, i) for g in (3, 1, 2) for i in (2, 1)]
    df = spark.createDataFrame(rows, "g long, i long")
    out = number_rows(df, order=[F.col("i").asc()], blocks=[(F.col("g"), False)], name="r", start=10).collect()
    got = sorted((r.r, r.g, r.i) for r in out)
    assert [(g, i) for _, g, i in got] == [(3, 1), (3, 2), (2, 1), (2, 2), (1, 1), (1, 2)]
    assert [r for r, _, _ in got] == list(range(10, 16))


SALE_COLS = "t_dat string, customer_id string, article_id string, price string, sales_channel_rcd string"


def _history(spark, n):
    return spark.createDataFrame([(f"2020-01-0{i % 9 + 1}", f"c{i}", "1", "1.0", "1", i) for i in range(1, n + 1)], SALE_COLS + ", line_no long")


def _delivered(spark, rows):
    return spark.createDataFrame(rows, "batch_id long, arrived_at timestamp, line_no long, " + SALE_COLS)


def test_prepend_puts_newest_delivery_first_and_ignores_copies(spark):
    t1, t2 = dt.datetime(2021, 7, 1, 8), dt.datetime(2021, 7, 2, 8)
    delivered = _delivered(
        spark,
        [
            (1, t1, 1, "2021-07-01", "c1", "1", "1.0", "1"),
            (1, t1, 2, "2021-07-01", "c2", "1", "1.0", "1"),
            (1, t1, 1, "2021-07-01", "c1", "1", "1.0", "1"),  # a repeated copy
            (2, t2, 3, "2021-07-02", "c5", "1", "1.0", "1"),
            (2, t2, 1, "2021-07-02", "c3", "1", "1.0", "1"),
            (2, t2, 2, "2021-07-02", "c4", "1", "1.0", "1"),
        ],
    )
    out = prepend_transactions(_history(spark, 4), delivered, block_rows=2).orderBy("source_rank").collect()
    assert [(r.batch_id, r.line_no) for r in out] == [
        (2, 1), (2, 2), (2, 3), (1, 1), (1, 2), (None, 1), (None, 2), (None, 3), (None, 4)
    ]
    assert [r.source_rank for r in out] == list(range(1, 10))


def test_deliveries_go_in_front_of_a_history_that_stays_in_place(spark):
    t1, t2 = dt.datetime(2021, 7, 1), dt.datetime(2021, 7, 2)
    first = (1, t1, 1, "2021-07-01", "c1", "1", "1.0", "1")
    delivered = _delivered(spark, [first, first, (2, t2, 7, "2021-07-02", "c3", "1", "1.0", "1"), (2, t2, 2, "2021-07-02", "c2", "1", "1.0", "1")])
    history = _history(spark, 6).where("line_no <> 3")
    out = in_front_of_history(history, delivered, block_rows=2)
    expected = prepend_transactions(history, delivered, block_rows=2).orderBy("source_rank").collect()
    got = out.orderBy("line_no").collect()
    assert [r.customer_id for r in got] == [r.customer_id for r in expected]
    assert [r.line_no for r in got] == [1, 2, 3, 4, 5, 7, 8, 9]
    # Without deliveries nothing is left to be moved.
    plan = in_front_of_history(history, delivered.limit(0))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Join" not in plan


def test_arrival_order_appends_deliveries_oldest_first(spark):
    t1, t2 = dt.datetime(2021, 7, 1), dt.datetime(2021, 7, 2)
    delivered = _delivered(
        spark,
        [(2, t2, 1, "x", "b2", "1", "1", "1"), (1, t1, 2, "x", "b1l2", "1", "1", "1"), (1, t1, 1, "x", "b1l1", "1", "1", "1")],
    )
    out = in_arrival_order(_history(spark, 3), delivered).orderBy("line_no").collect()
    assert [r.customer_id for r in out] == ["c1", "c2", "c3", "b1l1", "b1l2", "b2"]
    assert [r.line_no for r in out] == [1, 2, 3, 4, 5, 6]
