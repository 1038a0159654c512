"""Versions of a customer over time, built from the dimension and its deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstar.operators.cleaning import CUSTOMER_CLEAN_COLUMNS, clean_customers
from loomstar.operators.deliveries import one_copy
from loomstar.operators.dimensions import CUSTOMER_TEXT_LIMITS, split_valid


def customer_history(dim_customers: DataFrame, customer_updates: DataFrame) -> DataFrame:
    """One row per customer and version, with the time from and to which it holds.

    The dimension's row is the first version and has no start. A delivered row starts
    a new version if any of its columns differs from the row before it; a missing value
    is a value like any other. Rows that the dimension would not store are left out.
    """
    delivered, _ = split_valid(clean_customers(one_copy(customer_updates)), "customer_id", CUSTOMER_TEXT_LIMITS)
    order = ("valid_from", "batch_id", "line_no")
    first = dim_customers.select(
        *CUSTOMER_CLEAN_COLUMNS,
        F.lit(None).cast("timestamp").alias("valid_from"),
        *(F.lit(None).cast("long").alias(c) for c in order[1:]),
    )
    states = first.unionByName(
        delivered.select(*CUSTOMER_CLEAN_COLUMNS, F.col("arrived_at").cast("timestamp").alias("valid_from"), *order[1:])
    )
    # Missing positions come first, so the dimension's row leads.
    in_order = Window.partitionBy("customer_id").orderBy(*order)
    values = F.struct(*(c for c in CUSTOMER_CLEAN_COLUMNS if c != "customer_id"))
    changed = states.withColumn("_before", F.lag(values).over(in_order)).where(~values.eqNullSafe(F.col("_before")))
    until = F.lead("valid_from").over(in_order)
    return changed.select(
        "customer_id",
        F.row_number().over(in_order).alias("version"),
        *CUSTOMER_CLEAN_COLUMNS[1:],
        "valid_from",
        until.alias("valid_to"),
        F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"),
    )
