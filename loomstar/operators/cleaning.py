"""Cleaning of raw source lines into typed rows.

Each cleaner is a short chain of projections (plus, for sales, one filter) that
Spark fuses into the scan's code-generated stage; no row leaves the JVM. Values
that several later expressions read (a parsed number, a de-tokenised key) are
computed in their own projection first, so each regular expression runs once per
value and the optimizer never has to inline one expression many times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstar.functions.labels import age_band
from loomstar.functions.money import rounded_price
from loomstar.functions.parsing import (
    is_null_token,
    null_if_token,
    parse_date,
    parse_number,
    text_or_unknown,
    whole_or_null,
    zero_pad_key,
)
from loomstar.sources.tables import ARTICLE_COLUMNS, LINEAGE_COLUMNS, TRANSACTION_COLUMNS

# Catalogue columns holding integer codes; every other catalogue column is text.
ARTICLE_NUMBER_COLUMNS = (
    "product_type_no",
    "graphical_appearance_no",
    "department_no",
    "index_group_no",
    "section_no",
    "garment_group_no",
)

CUSTOMER_CLEAN_COLUMNS = (
    "customer_id",
    "fn",
    "active",
    "club_member_status",
    "fashion_news_frequency",
    "age",
    "postal_code",
    "age_group",
)

TRANSACTION_CLEAN_COLUMNS = (
    "line_no",
    "transaction_date",
    "customer_id",
    "article_id",
    "price",
    "sales_channel",
    "source_file",
)

TRANSACTIONS_SOURCE_FILE = "transactions_train.csv"


def _lineage(df: DataFrame) -> list[str]:
    return [c for c in LINEAGE_COLUMNS if c in df.columns and c != "line_no"]


def article_numbers(raw: DataFrame) -> DataFrame:
    """Raw catalogue lines plus `_num_<code>`: each code column parsed as a double."""
    return raw.withColumns({f"_num_{c}": parse_number(c) for c in ARTICLE_NUMBER_COLUMNS}).withColumn(
        "_key", null_if_token("article_id")
    )


def clean_articles(raw: DataFrame, key_width: int = 10, keep_numbers: bool = False) -> DataFrame:
    """Normalise catalogue lines; one output row per input line, none dropped.

    article_id is zero-padded (never truncated, NULL stays NULL); the six code
    columns become whole numbers or NULL; every other column keeps its raw text,
    or 'Unknown' where the value counts as missing. With keep_numbers the parsed
    doubles behind the codes stay as `_num_<code>` (for range checks).
    """
    staged = article_numbers(raw)
    cols = []
    for c in ARTICLE_COLUMNS:
        if c == "article_id":
            cols.append(zero_pad_key(F.col("_key"), key_width).alias(c))
        elif c in ARTICLE_NUMBER_COLUMNS:
            cols.append(whole_or_null(F.col(f"_num_{c}")).alias(c))
        else:
            cols.append(text_or_unknown(c).alias(c))
    extra = [f"_num_{c}" for c in ARTICLE_NUMBER_COLUMNS] if keep_numbers else []
    return staged.select(*_lineage(raw), *cols, "line_no", *extra)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Normalise customer lines; one output row per input line, none dropped.

    Ages and the two flags become numbers, ages are banded, and missing status or
    news frequency becomes 'Unknown' (the literal 'NONE' is a real value and stays).
    """
    staged = raw.withColumns({"_age": parse_number("age"), "_fn": parse_number("fn"), "_active": parse_number("active")})
    return staged.select(
        *_lineage(raw),
        null_if_token("customer_id").alias("customer_id"),
        F.col("_fn").alias("fn"),
        F.col("_active").alias("active"),
        text_or_unknown("club_member_status").alias("club_member_status"),
        text_or_unknown("fashion_news_frequency").alias("fashion_news_frequency"),
        F.col("_age").alias("age"),
        null_if_token("postal_code").alias("postal_code"),
        age_band(F.col("_age")).alias("age_group"),
        "line_no",
    )


def typed_transactions(raw: DataFrame, key_width: int = 10) -> DataFrame:
    """Every raw sales line with its typed values, before any line is dropped.

    Besides the cleaned columns this keeps `price_rounded` (the price at 4 decimals,
    decimal(38,4)) and `channel_number` (the parsed channel before truncation) so
    later steps can test ranges without reparsing, and the raw text of each source
    column as `src_<name>` for quarantine output. Jobs that do not read a column
    never compute it: Catalyst prunes it.
    """
    stage1 = raw.select(
        *_lineage(raw),
        "line_no",
        *[F.col(c).alias(f"src_{c}") for c in TRANSACTION_COLUMNS],
        parse_date("t_dat").alias("transaction_date"),
        null_if_token("customer_id").alias("customer_id"),
        null_if_token("article_id").alias("_article"),
        parse_number("price").alias("price"),
        parse_number("sales_channel_rcd").alias("channel_number"),
    )
    return stage1.select(
        *_lineage(raw),
        "line_no",
        "transaction_date",
        "customer_id",
        zero_pad_key(F.col("_article"), key_width).alias("article_id"),
        "price",
        F.col("channel_number").try_cast("int").alias("sales_channel"),
        F.lit(TRANSACTIONS_SOURCE_FILE).alias("source_file"),
        rounded_price(F.col("price")).alias("price_rounded"),
        "channel_number",
        *[f"src_{c}" for c in TRANSACTION_COLUMNS],
    )


def complete_raw_sale() -> Column:
    """The raw line will have a date, customer, article and price once typed.

    Stated on the raw columns so that, when Spark pushes it towards the scan, it
    carries one date parse and one number match rather than the whole typed
    projection.
    """
    return (
        parse_date("t_dat").isNotNull()
        & ~is_null_token("customer_id")
        & ~is_null_token("article_id")
        & parse_number("price").isNotNull()
    )


def clean_transactions(raw: DataFrame, key_width: int = 10, keep_rounded: bool = False) -> DataFrame:
    """Typed sales lines with a date, customer, article and price; others dropped.

    Repeated identical lines, zero and negative prices stay.
    """
    typed = typed_transactions(raw.where(complete_raw_sale()), key_width)
    if keep_rounded:
        return typed
    return typed.select(*_lineage(raw), *TRANSACTION_CLEAN_COLUMNS)
