"""The sales fact: referential filter, stored price, surrogate key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstar.functions.money import PRICE_LIMIT, PRICE_TYPE
from loomstar.functions.packing import packed, unpacked
from loomstar.operators.ordering import DEFAULT_BLOCK_ROWS, number_rows, position_block
from loomstar.operators.skew import frequent_keys, join_by_key

FACT_COLUMNS = (
    "sale_id",
    "customer_id",
    "article_id",
    "transaction_date",
    "price",
    "sales_channel",
    "source_file",
)

BROADCAST_KEYS = 1_000_000
"""Most absent keys that every executor holds at once; about 100 MB."""


def sale_month(date: Column | str = "transaction_date") -> Column:
    """Partition value of a sale: its month as 'yyyy-MM'."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_format(d, "yyyy-MM")


def with_key_flags(sales: DataFrame, dim_articles: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Add `known_customer` and `known_article`: is the key stored in its dimension?

    Keys compare exactly. The dimension sides are key-only projections, so a
    broadcast (chosen at run time when they are small) ships only keys. The lines of a
    best-selling article are dealt to several tasks.
    """
    customers = dim_customers.select("customer_id", F.lit(True).alias("known_customer"))
    articles = dim_articles.select("article_id", F.lit(True).alias("known_article"))
    return (
        join_by_key(sales.join(customers, "customer_id", "left"), articles, "article_id", "left", frequent_keys(sales, "article_id"))
        .withColumn("known_customer", F.coalesce("known_customer", F.lit(False)))
        .withColumn("known_article", F.coalesce("known_article", F.lit(False)))
    )


def absent_keys(sales: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Every key of `sales` that its dimension lacks, once."""
    short = packed(key).alias(key)
    used = sales.where(F.col(key).isNotNull()).select(short).distinct()
    return used.join(dim.select(short), key, "left_anti").select(unpacked(key).alias(key))


def with_absent_flags(sales: DataFrame, absent_articles: DataFrame, absent_customers: DataFrame) -> DataFrame:
    """The same flags as `with_key_flags`, from stored tables of the keys that the dimensions lack.

    Few keys are absent, so these tables are broadcast and the sales stay where they are. Only
    beyond BROADCAST_KEYS keys are the sales dealt by key.
    """
    for table, key, known in (
        (absent_customers, "customer_id", "known_customer"),
        (absent_articles, "article_id", "known_article"),
    ):
        absent = table.select(key, F.lit(True).alias("_absent"))
        if table.count() <= BROADCAST_KEYS:
            sales = sales.join(F.broadcast(absent), key, "left")
        else:
            sales = join_by_key(sales, absent, key, "left", frequent_keys(sales, key))
        sales = sales.withColumn(known, F.col(key).isNotNull() & F.col("_absent").isNull()).drop("_absent")
    return sales


def keep_known(sales: DataFrame, dim_articles: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Sales whose customer and article are both stored keys (two semi-joins)."""
    by_customers = sales.join(dim_customers.select("customer_id"), "customer_id", "left_semi")
    return join_by_key(by_customers, dim_articles.select("article_id"), "article_id", "left_semi", frequent_keys(sales, "article_id"))


def price_fits() -> Column:
    """The 4-decimal price fits decimal(10,4)."""
    return F.col("price_rounded").isNotNull() & (F.abs("price_rounded") < F.lit(PRICE_LIMIT))


def stored_price() -> Column:
    return F.col("price_rounded").cast(PRICE_TYPE)


def build_fact(
    known_sales: DataFrame,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    number: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """(fact rows, price-overflow rejects) from typed sales with known keys.

    `known_sales` carries `line_no` and `price_rounded`. sale_id numbers the stored
    rows 1..N in ascending line_no, without gaps. With number=False the sale_id is
    left out (for report plans, which never read it).
    """
    fits = known_sales.where(price_fits())
    overflow = known_sales.where(~price_fits())
    fact = fits.withColumn("price", stored_price())
    if number:
        fact = number_rows(
            fact,
            order=[F.col("line_no").asc()],
            blocks=[(position_block("line_no", block_rows), True)],
            name="sale_id",
        )
        return fact.select(*FACT_COLUMNS, "line_no"), overflow
    return fact.select(*FACT_COLUMNS[1:], "line_no"), overflow
