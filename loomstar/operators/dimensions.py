"""Dimension tables: validity checks, first row per key, and the date dimension."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstar.functions.calendar import calendar_columns
from loomstar.operators.cleaning import CUSTOMER_CLEAN_COLUMNS
from loomstar.sources.tables import ARTICLE_COLUMNS

# Longest text, in characters, each stored article column accepts (None: no limit).
# Columns not listed are integer codes.
ARTICLE_TEXT_LIMITS: Mapping[str, int | None] = {
    "article_id": 20,
    "product_code": 20,
    "prod_name": 255,
    "product_type_name": 100,
    "product_group_name": 100,
    "graphical_appearance_name": 100,
    "colour_group_code": 10,
    "colour_group_name": 100,
    "perceived_colour_value_name": 100,
    "perceived_colour_master_name": 100,
    "department_name": 100,
    "index_code": 10,
    "index_name": 100,
    "index_group_name": 100,
    "section_name": 100,
    "garment_group_name": 100,
    "detail_desc": None,
}

# Longest text each stored customer column accepts.
CUSTOMER_TEXT_LIMITS: Mapping[str, int | None] = {
    "customer_id": 80,
    "club_member_status": 255,
    "fashion_news_frequency": 255,
    "postal_code": 255,
}

DATE_COLUMNS = (
    "date_id",
    "year",
    "quarter",
    "month",
    "month_name",
    "week",
    "day_of_week",
    "day_name",
    "is_weekend",
)


def rejection_reason(key: str, limits: Mapping[str, int | None]) -> Column:
    """The first reason a cleaned dimension line cannot be stored, or NULL if it can.

    'null_key' when the key is missing, else 'too_long:<column>' for the first
    column (in table order) whose text exceeds its limit.
    """
    expr = F.when(F.col(key).isNull(), F.lit("null_key"))
    for column, limit in limits.items():
        if limit is not None:
            expr = expr.when(F.length(column) > F.lit(limit), F.lit(f"too_long:{column}"))
    return expr


def first_row_per_key(
    df: DataFrame, key: str, columns: Sequence[str], order: str = "line_no"
) -> DataFrame:
    """One row per key: the whole row with the smallest `order` value.

    `min_by` is an ordinary aggregate, so Spark combines map-side before the
    shuffle: a key repeated on many lines costs one partial row per task, never a
    whole group in one task.
    """
    payload = F.struct(*[F.col(c) for c in columns if c != key])
    picked = df.groupBy(key).agg(F.min_by(payload, F.col(order)).alias("_first"))
    return picked.select(key, "_first.*").select(*columns)


def split_valid(df: DataFrame, key: str, limits: Mapping[str, int | None]) -> tuple[DataFrame, DataFrame]:
    """(valid lines, set-aside lines with a `reason` column)."""
    tagged = df.withColumn("reason", rejection_reason(key, limits))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected


def build_dim_articles(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dim_articles, quarantined lines) from cleaned catalogue lines."""
    valid, rejected = split_valid(clean, "article_id", ARTICLE_TEXT_LIMITS)
    return first_row_per_key(valid, "article_id", ARTICLE_COLUMNS), rejected


def build_dim_customers(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dim_customers, quarantined lines) from cleaned customer lines."""
    valid, rejected = split_valid(clean, "customer_id", CUSTOMER_TEXT_LIMITS)
    return first_row_per_key(valid, "customer_id", CUSTOMER_CLEAN_COLUMNS), rejected


def date_rows(days: DataFrame, day: str = "date_id") -> DataFrame:
    """Calendar attributes for a one-column DataFrame of distinct days."""
    d = F.col(day)
    attrs = calendar_columns(d)
    return days.select(d.alias("date_id"), *[e.alias(n) for n, e in attrs.items()])


def build_dim_date(clean_sales: DataFrame) -> DataFrame:
    """One row per distinct sale day of the cleaned sales (gaps are not filled)."""
    days = clean_sales.select(F.col("transaction_date").alias("date_id")).distinct()
    return date_rows(days)
