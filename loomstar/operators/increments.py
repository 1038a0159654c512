"""Applying deliveries to a stored warehouse, all pending deliveries in one pass.

Deliveries take effect in arrival order: a delivery's own dimension rows first,
then its sales, which are kept only if both keys exist at that moment. Instead of
replaying deliveries one by one, each key carries the position of the delivery
that made it available (NULL for keys already stored), and each sale the position
of its own delivery; a sale's key is available iff it was stored before or added
at or before the sale's position. That is one join per dimension, whatever the
number of deliveries, and gives the same result as applying them in turn.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.operators.checks import raw_reject_rows, reject_reason
from loomstar.operators.cleaning import typed_transactions
from loomstar.operators.deliveries import delivery_position, keys_also_in, one_copy
from loomstar.operators.dimensions import date_rows
from loomstar.operators.fact import FACT_COLUMNS, sale_month, stored_price
from loomstar.operators.ordering import DEFAULT_BLOCK_ROWS, number_rows, position_block

APPENDED_COLUMNS = (*FACT_COLUMNS, "batch_id", "line_no")


@dataclass(frozen=True)
class Increment:
    """What one application of pending deliveries adds."""

    fact_rows: DataFrame  # appended sales: fact columns + batch_id, line_no, sale_month
    rejects: DataFrame  # rejected delivered sales: raw text + reason
    new_dates: DataFrame  # dim_date rows for days not yet in the dimension


def _availability(dim: DataFrame, added: DataFrame, sales: DataFrame, key: str, prefix: str) -> DataFrame:
    """Keys the delivered sales use: stored ones (no position) and added ones."""
    stored = keys_also_in(dim, sales, key).select(
        key, F.lit(True).alias(f"{prefix}_present"), F.lit(None).alias(f"{prefix}_at")
    )
    stored = stored.withColumn(f"{prefix}_at", F.col(f"{prefix}_at").cast(added.schema["added_at"].dataType))
    new = added.select(key, F.lit(True).alias(f"{prefix}_present"), F.col("added_at").alias(f"{prefix}_at"))
    return stored.unionByName(new)


def _available(prefix: str) -> F.Column:
    present = F.coalesce(F.col(f"{prefix}_present"), F.lit(False))
    at = F.col(f"{prefix}_at")
    return present & (at.isNull() | (at <= delivery_position()))


def apply_sales(
    dim_articles: DataFrame,
    dim_customers: DataFrame,
    dim_date: DataFrame,
    new_articles: DataFrame,
    new_customers: DataFrame,
    transaction_batches: DataFrame,
    first_sale_id: int,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> Increment:
    """Clean delivered sales, keep those whose keys exist in time, number them.

    `dim_*` are the stored dimensions before these deliveries; `new_*` are the
    rows the deliveries add (with `added_at`). Kept sales get sale_id from
    `first_sale_id` on, in (arrived_at, batch_id, line_no) order. All three results come from
    the judged sales: `keep` may write them and read them back, so that keys are looked up once.
    """
    typed = typed_transactions(one_copy(transaction_batches))
    cust = _availability(dim_customers, new_customers, typed, "customer_id", "_c")
    art = _availability(dim_articles, new_articles, typed, "article_id", "_a")
    flagged = typed.join(cust, "customer_id", "left").join(art, "article_id", "left")
    with_reason = keep(
        flagged.withColumn("reason", reject_reason(_available("_c"), _available("_a"))).select(*typed.columns, "reason")
    )

    kept = with_reason.where(F.col("reason").isNull()).withColumn("price", stored_price())
    numbered = number_rows(
        kept,
        order=[F.col("line_no").asc()],
        blocks=[
            (F.unix_micros(F.col("arrived_at").cast("timestamp")), True),
            (F.col("batch_id"), True),
            (position_block("line_no", block_rows), True),
        ],
        name="sale_id",
        start=first_sale_id,
    )
    fact_rows = numbered.select(*APPENDED_COLUMNS, sale_month().alias("sale_month"))

    days = (
        with_reason.where(
            F.col("transaction_date").isNotNull()
            & F.col("customer_id").isNotNull()
            & F.col("article_id").isNotNull()
            & F.col("price").isNotNull()
        )
        .select(F.col("transaction_date").alias("date_id"))
        .distinct()
        .join(dim_date.select("date_id"), "date_id", "left_anti")
    )
    return Increment(fact_rows, raw_reject_rows(with_reason), date_rows(days))
