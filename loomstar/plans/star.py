"""The star schema as one lazy plan: raw sources -> cleaned -> dimensions -> fact.

Nothing here runs a job. `build_star` wires the operators together so every
report, check and load job composes the same definitions, and Catalyst prunes
whatever a given job does not read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.functions.calendar import calendar_columns
from loomstar.functions.labels import channel_label
from loomstar.operators.cleaning import (
    clean_articles,
    clean_customers,
    complete_raw_sale,
    typed_transactions,
)
from loomstar.operators.dimensions import build_dim_articles, build_dim_customers, build_dim_date
from loomstar.operators.fact import build_fact, keep_known
from loomstar.operators.ordering import DEFAULT_BLOCK_ROWS
from loomstar.operators.skew import frequent_keys, join_by_key
from loomstar.sources.tables import raw_articles, raw_customers, raw_transactions


@dataclass(frozen=True)
class Warehouse:
    """The four star tables. `fact` may lack sale_id when only reports read it."""

    dim_articles: DataFrame
    dim_customers: DataFrame
    dim_date: DataFrame
    fact: DataFrame


class Star:
    """Every stage of one warehouse build, as lazy DataFrames built on first use.

    Only the stages a job touches are ever constructed, so a report does not pay
    for analysing the sale_id numbering it never reads.
    """

    def __init__(
        self,
        articles: DataFrame,
        customers: DataFrame,
        transactions: DataFrame,
        block_rows: int = DEFAULT_BLOCK_ROWS,
    ):
        self.raw_articles = articles
        self.raw_customers = customers
        self.raw_transactions = transactions
        self.block_rows = block_rows

    @cached_property
    def clean_articles(self) -> DataFrame:
        return clean_articles(self.raw_articles)

    @cached_property
    def clean_customers(self) -> DataFrame:
        return clean_customers(self.raw_customers)

    @cached_property
    def typed_sales(self) -> DataFrame:
        """Every raw sales line, typed, none dropped."""
        return typed_transactions(self.raw_transactions)

    @cached_property
    def clean_sales(self) -> DataFrame:
        """Typed sales with date, customer, article and price present."""
        return typed_transactions(self.raw_transactions.where(complete_raw_sale()))

    @cached_property
    def _articles(self) -> tuple[DataFrame, DataFrame]:
        return build_dim_articles(self.clean_articles)

    @cached_property
    def _customers(self) -> tuple[DataFrame, DataFrame]:
        return build_dim_customers(self.clean_customers)

    @property
    def dim_articles(self) -> DataFrame:
        return self._articles[0]

    @property
    def article_rejects(self) -> DataFrame:
        return self._articles[1]

    @property
    def dim_customers(self) -> DataFrame:
        return self._customers[0]

    @property
    def customer_rejects(self) -> DataFrame:
        return self._customers[1]

    @cached_property
    def dim_date(self) -> DataFrame:
        return build_dim_date(self.clean_sales)

    @cached_property
    def known_sales(self) -> DataFrame:
        """Clean sales whose customer and article are stored keys."""
        return keep_known(self.clean_sales, self.dim_articles, self.dim_customers)

    @cached_property
    def _fact(self) -> tuple[DataFrame, DataFrame]:
        return build_fact(self.known_sales, block_rows=self.block_rows)

    @property
    def fact(self) -> DataFrame:
        """Fact rows with sale_id (and line_no)."""
        return self._fact[0]

    @property
    def price_rejects(self) -> DataFrame:
        return self._fact[1]

    @cached_property
    def report_fact(self) -> DataFrame:
        """Fact rows without the sale_id pass, for plans that never read it."""
        return build_fact(self.known_sales, number=False)[0]

    def article_reports(self) -> Warehouse:
        """The tables for reports that join sales to articles after adding them up by article.

        That join drops the sales of unknown articles, so only customers are looked up for each sale.
        """
        sales = self.clean_sales.join(self.dim_customers.select("customer_id"), "customer_id", "left_semi")
        return Warehouse(self.dim_articles, self.dim_customers, self.dim_date, build_fact(sales, number=False)[0])

    def warehouse(self, numbered: bool = False) -> Warehouse:
        """The four tables; with numbered=False the fact skips the sale_id pass."""
        fact = self.fact if numbered else self.report_fact
        return Warehouse(self.dim_articles, self.dim_customers, self.dim_date, fact)


def build_star(
    articles: DataFrame,
    customers: DataFrame,
    transactions: DataFrame,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> Star:
    """Wire raw source DataFrames (conformed string columns plus line_no) into a Star."""
    return Star(articles, customers, transactions, block_rows)


def star_from_folder(spark: SparkSession, folder: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> Star:
    """Build the star over the three raw tables stored in `folder`."""
    return build_star(
        raw_articles(spark, folder),
        raw_customers(spark, folder),
        raw_transactions(spark, folder),
        block_rows,
    )


def sales_enriched(wh: Warehouse) -> DataFrame:
    """Every fact row with its day, article and customer attributes and channel label.

    The day's attributes are the date dimension's (a pure function of the day, and
    every fact day is in the dimension), so they are computed in place rather than
    joined. The two entity joins are equi-joins on unique dimension keys; adaptive
    execution broadcasts a small dimension, and a best-selling article is dealt to several tasks.
    """
    fact = wh.fact
    if "sale_id" not in fact.columns:
        fact = fact.withColumn("sale_id", F.lit(None).cast("long"))
    cal = calendar_columns(F.col("transaction_date"))
    articles = wh.dim_articles.select(
        "article_id",
        "prod_name",
        "product_type_name",
        "product_group_name",
        "department_name",
        "index_name",
        "index_group_name",
        "garment_group_name",
        "colour_group_name",
        "section_name",
    )
    customers = wh.dim_customers.select(
        "customer_id", "age", "age_group", "club_member_status", "fashion_news_frequency"
    )
    # Articles come last, so that their long texts are not moved again.
    by_customer = fact.join(customers, "customer_id", "inner")
    joined = join_by_key(by_customer, articles, "article_id", "inner", frequent_keys(fact, "article_id"))
    return joined.select(
        "sale_id",
        "transaction_date",
        *[cal[c].alias(c) for c in ("year", "quarter", "month", "month_name", "week", "is_weekend")],
        "article_id",
        "prod_name",
        "product_type_name",
        "product_group_name",
        "department_name",
        "index_name",
        "index_group_name",
        "garment_group_name",
        "colour_group_name",
        "section_name",
        "customer_id",
        "age",
        "age_group",
        "club_member_status",
        "fashion_news_frequency",
        "price",
        "sales_channel",
        channel_label(F.col("sales_channel")).alias("channel_name"),
    )
