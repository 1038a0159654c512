"""Raw source tables and their expected columns.

Sources are matched by column name after lower-casing and trimming, never by
position. Extra columns are dropped; an absent optional column becomes NULL; an
absent required column stops the job before anything is written.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = logging.getLogger(__name__)

# Raw article columns, in catalogue table order.
ARTICLE_COLUMNS = (
    "article_id",
    "product_code",
    "prod_name",
    "product_type_no",
    "product_type_name",
    "product_group_name",
    "graphical_appearance_no",
    "graphical_appearance_name",
    "colour_group_code",
    "colour_group_name",
    "perceived_colour_value_name",
    "perceived_colour_master_name",
    "department_no",
    "department_name",
    "index_code",
    "index_name",
    "index_group_no",
    "index_group_name",
    "section_no",
    "section_name",
    "garment_group_no",
    "garment_group_name",
    "detail_desc",
)
ARTICLE_REQUIRED = ("article_id",)

# Raw customer columns after header normalisation (the files spell FN and Active).
CUSTOMER_COLUMNS = (
    "customer_id",
    "fn",
    "active",
    "club_member_status",
    "fashion_news_frequency",
    "age",
    "postal_code",
)
CUSTOMER_REQUIRED = ("customer_id",)

# Raw sales columns.
TRANSACTION_COLUMNS = ("t_dat", "customer_id", "article_id", "price", "sales_channel_rcd")
TRANSACTION_REQUIRED = ("t_dat", "customer_id", "article_id", "price")

# Columns that identify a row's position in its source, carried through unchanged.
LINEAGE_COLUMNS = ("batch_id", "arrived_at", "line_no")


class MissingColumnError(ValueError):
    """A source lacks a column the warehouse cannot do without."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def normalise_headers(df: DataFrame) -> DataFrame:
    """Lower-case and trim column names; values are left untouched."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def conform(
    df: DataFrame,
    columns: Sequence[str],
    required: Sequence[str] = (),
    source: str = "source",
) -> DataFrame:
    """Select `columns` by normalised name, as strings, plus any lineage columns.

    Raises MissingColumnError when a required column is absent. Absent optional
    columns become NULL strings.
    """
    df = normalise_headers(df)
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnError(f"{source} lacks required column(s): {', '.join(missing)}")
    absent = [c for c in columns if c not in present]
    if absent:
        LOG.warning("%s lacks column(s) %s; they are read as NULL", source, ", ".join(absent))
    lineage = [F.col(c) for c in LINEAGE_COLUMNS if c in present]
    values = [
        (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
        for c in columns
    ]
    return df.select(*lineage, *values)


def raw_articles(spark: SparkSession, folder: str, name: str = "articles") -> DataFrame:
    return conform(read_table(spark, folder, name), ARTICLE_COLUMNS, ARTICLE_REQUIRED, name)


def raw_customers(spark: SparkSession, folder: str, name: str = "customers") -> DataFrame:
    return conform(read_table(spark, folder, name), CUSTOMER_COLUMNS, CUSTOMER_REQUIRED, name)


def raw_transactions(spark: SparkSession, folder: str, name: str = "transactions_train") -> DataFrame:
    return conform(read_table(spark, folder, name), TRANSACTION_COLUMNS, TRANSACTION_REQUIRED, name)
