"""Versions of customers: changes start one, repeats and copies do not."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from loomstar.operators.history import customer_history
from loomstar.plans import queries as q

# Made-up customers and deliveries.
HISTORY = "customer_id string, fn double, active double, club_member_status string, fashion_news_frequency string, age double, postal_code string, age_group string"
UPDATES = "batch_id long, arrived_at timestamp, line_no long, customer_id string, fn string, active string, club_member_status string, fashion_news_frequency string, age string, postal_code string"


def test_versions(spark):
    known = spark.createDataFrame([("a", None, 1.0, "ACTIVE", "NONE", 30.0, "p", None)], HISTORY)
    known = known.withColumn("age_group", F.lit("26-35"))
    day = [datetime(2021, 7, d) for d in range(1, 5)]
    row = lambda batch, line, who, status: (batch, day[batch], line, who, None, "1", status, "NONE", "30", "p")
    updates = [row(1, 1, "b", "ACTIVE"), row(1, 2, "b", "ACTIVE"), row(2, 1, "b", "LEFT CLUB"), row(2, 1, "b", "LEFT CLUB"),
               row(3, 1, "b", "ACTIVE"), row(2, 2, "a", "LEFT CLUB"), row(2, 3, None, "ACTIVE")]
    found = customer_history(known, spark.createDataFrame(updates, UPDATES)).collect()
    seen = {(r.customer_id, r.version): (r.club_member_status, r.valid_from, r.valid_to, r.is_current) for r in found}
    assert seen == {
        ("a", 1): ("ACTIVE", None, day[2], False),
        ("a", 2): ("LEFT CLUB", day[2], None, True),
        ("b", 1): ("ACTIVE", day[1], day[2], False),
        ("b", 2): ("LEFT CLUB", day[2], day[3], False),
        ("b", 3): ("ACTIVE", day[3], None, True),
    }


def test_first_versions_are_the_extended_dimension(spark, odd):
    first = q.customer_history_build(spark, odd).where("version = 1").drop("version", "valid_from", "valid_to", "is_current")
    extended = q.append_new_customers(spark, odd).select(*first.columns)
    assert first.exceptAll(extended).isEmpty() and extended.exceptAll(first).isEmpty()
