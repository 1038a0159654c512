"""Data checks that the warehouse tables would otherwise enforce on insert.

Parquet tables have no primary keys, foreign keys or column limits, so these
checks run as ordinary Spark jobs and return the violating rows. Each one reads
its input once: per-row problems are built as an array of candidate structs and
exploded, and per-column counts are one aggregate row that is then unpivoted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstar.functions.parsing import (
    is_null_token,
    parse_date,
    parse_number,
    truncated_out_of_range,
    whole_out_of_range,
)
from loomstar.operators.cleaning import ARTICLE_NUMBER_COLUMNS, clean_articles
from loomstar.operators.dimensions import (
    ARTICLE_TEXT_LIMITS,
    CUSTOMER_TEXT_LIMITS,
    rejection_reason,
)
from loomstar.operators.fact import price_fits, with_key_flags


def number_as_text(x: Column) -> Column:
    """A double of size 1 or more as its shortest decimal text: no exponent, no zeros after the point."""
    text = x.cast("string")
    fraction = F.regexp_extract(text, r"\.([0-9]+)", 1)
    power = F.coalesce(F.regexp_extract(text, "E([0-9]+)", 1).try_cast("int"), F.lit(0))
    digits = F.rpad(fraction, F.greatest(F.length(fraction), power), "0")
    whole = F.concat(F.regexp_extract(text, "^-?[0-9]+", 0), F.substring(digits, F.lit(1), power))
    rest = F.rtrim(F.substring(digits, power + 1, F.length(digits)), F.lit("0"))
    return F.when(rest == "", whole).otherwise(F.concat(whole, F.lit("."), rest))


# --- keys -----------------------------------------------------------------------


def _key_problems(clean: DataFrame, key: str, table: str) -> DataFrame:
    nulls = (
        clean.where(F.col(key).isNull())
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 0)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(None).cast("string").alias("key_value"),
            F.lit("null_key").alias("problem"),
            "row_count",
            F.lit(None).cast("long").alias("kept_line_no"),
        )
    )
    repeated = (
        clean.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"), F.min("line_no").alias("kept_line_no"))
        .where(F.col("row_count") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.col(key).alias("key_value"),
            F.lit("duplicate_key").alias("problem"),
            "row_count",
            "kept_line_no",
        )
    )
    return nulls.unionByName(repeated)


def primary_key_check(clean_articles: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Null and repeated keys among cleaned dimension lines (before first-row-wins)."""
    return _key_problems(clean_articles, "article_id", "articles").unionByName(
        _key_problems(clean_customers, "customer_id", "customers")
    )


def stored_key_violations(dim: DataFrame, key: str) -> DataFrame:
    """Keys that are NULL or held by more than one row of a stored dimension."""
    return (
        dim.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col(key).isNull() | (F.col("row_count") > 1))
    )


def foreign_key_check(clean_sales: DataFrame, dim_articles: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Cleaned sales whose customer or article is not a stored dimension key."""
    flagged = with_key_flags(clean_sales, dim_articles, dim_customers)
    return flagged.where(~(F.col("known_customer") & F.col("known_article"))).select(
        "line_no",
        "customer_id",
        "article_id",
        (~F.col("known_customer")).alias("missing_customer"),
        (~F.col("known_article")).alias("missing_article"),
    )


# --- column limits --------------------------------------------------------------


def _problem(cond: Column, column: str, problem: str, value: Column) -> Column:
    return F.when(
        cond,
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(problem).alias("problem"),
            value.cast("string").alias("value"),
        ),
    )


def _explode_problems(df: DataFrame, table: str, candidates: list[Column]) -> DataFrame:
    found = df.select("line_no", F.filter(F.array(*candidates), lambda p: p.isNotNull()).alias("_p"))
    return found.where(F.size("_p") > 0).select(
        F.lit(table).alias("table_name"), "line_no", F.explode("_p").alias("_v")
    ).select("table_name", "line_no", "_v.column_name", "_v.problem", "_v.value")


def _too_long(limits: Mapping[str, int | None]) -> list[Column]:
    return [
        _problem(F.length(c) > F.lit(n), c, "too_long", F.col(c))
        for c, n in limits.items()
        if n is not None
    ]


def length_range_check(
    raw_articles: DataFrame, clean_customers: DataFrame, typed_sales: DataFrame
) -> DataFrame:
    """Values that do not fit the warehouse column types, one row per (line, column).

    Text longer than its column's limit is 'too_long'; a code or channel number
    outside the 32-bit range, or a price whose 4-decimal rounding reaches 10^6 in
    absolute value, is 'out_of_range'. Sales are checked after cleaning (dropped
    lines are not).
    """
    articles = clean_articles(raw_articles, keep_numbers=True)
    article_checks = _too_long(ARTICLE_TEXT_LIMITS) + [
        _problem(whole_out_of_range(F.col(f"_num_{c}")), c, "out_of_range", number_as_text(F.col(f"_num_{c}")))
        for c in ARTICLE_NUMBER_COLUMNS
    ]
    sales = typed_sales.where(
        F.col("transaction_date").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("article_id").isNotNull()
        & F.col("price").isNotNull()
    )
    sale_checks = _too_long({"customer_id": CUSTOMER_TEXT_LIMITS["customer_id"], "article_id": ARTICLE_TEXT_LIMITS["article_id"]}) + [
        _problem(
            truncated_out_of_range(F.col("channel_number")),
            "sales_channel",
            "out_of_range",
            number_as_text(F.col("channel_number")),
        ),
        _problem(~price_fits(), "price", "out_of_range", number_as_text(F.col("price"))),
    ]
    return (
        _explode_problems(articles, "articles", article_checks)
        .unionByName(_explode_problems(clean_customers, "customers", _too_long(CUSTOMER_TEXT_LIMITS)))
        .unionByName(_explode_problems(sales, "transactions", sale_checks))
    )


# --- sales quarantine -----------------------------------------------------------

REJECT_REASONS = (
    "bad_date",
    "missing_customer",
    "missing_article",
    "bad_price",
    "unknown_customer",
    "unknown_article",
    "price_out_of_range",
)


def reject_reason(known_customer: Column, known_article: Column) -> Column:
    """The first reason a typed sale does not reach the fact, or NULL if it does."""
    return (
        F.when(F.col("transaction_date").isNull(), F.lit("bad_date"))
        .when(F.col("customer_id").isNull(), F.lit("missing_customer"))
        .when(F.col("article_id").isNull(), F.lit("missing_article"))
        .when(F.col("price").isNull(), F.lit("bad_price"))
        .when(~known_customer, F.lit("unknown_customer"))
        .when(~known_article, F.lit("unknown_article"))
        .when(~price_fits(), F.lit("price_out_of_range"))
    )


def with_reject_reason(typed_sales: DataFrame, dim_articles: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Every typed sale with `reason` (NULL for lines that reach the fact)."""
    flagged = with_key_flags(typed_sales, dim_articles, dim_customers)
    return flagged.withColumn("reason", reject_reason(F.col("known_customer"), F.col("known_article")))


SALES_REJECT_COLUMNS = ("line_no", "t_dat", "customer_id", "article_id", "price", "sales_channel_rcd", "reason")


def raw_reject_rows(with_reason: DataFrame) -> DataFrame:
    """Rejected sales as their raw source text plus the reason."""
    return with_reason.where(F.col("reason").isNotNull()).select(
        *[c for c in ("batch_id", "arrived_at") if c in with_reason.columns],
        "line_no",
        F.col("src_t_dat").alias("t_dat"),
        F.col("src_customer_id").alias("customer_id"),
        F.col("src_article_id").alias("article_id"),
        F.col("src_price").alias("price"),
        F.col("src_sales_channel_rcd").alias("sales_channel_rcd"),
        "reason",
    )


def transaction_rejects(typed_sales: DataFrame, dim_articles: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Every raw sales line that does not reach the fact, with its first failing reason."""
    return raw_reject_rows(with_reject_reason(typed_sales, dim_articles, dim_customers)).select(
        *SALES_REJECT_COLUMNS
    )


# --- source profile -------------------------------------------------------------

# Raw columns (by normalised name) expected to hold numbers, and the date column.
NUMBER_SOURCE_COLUMNS = frozenset(
    {"price", "sales_channel_rcd", "age", "fn", "active", *ARTICLE_NUMBER_COLUMNS}
)
DATE_SOURCE_COLUMNS = frozenset({"t_dat"})


def profile_table(raw: DataFrame, table: str, skip: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Per raw column: rows, values counting as null, present values that do not parse."""
    columns = [c for c in raw.columns if c not in skip]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        norm = c.strip().lower()
        present = ~is_null_token(F.col(c))
        aggs.append(F.count_if(~present).alias(f"_null_{i}"))
        if norm in NUMBER_SOURCE_COLUMNS:
            bad = present & parse_number(F.col(c)).isNull()
            aggs.append(F.count_if(bad).alias(f"_bad_{i}"))
        elif norm in DATE_SOURCE_COLUMNS:
            bad = present & parse_date(F.col(c)).isNull()
            aggs.append(F.count_if(bad).alias(f"_bad_{i}"))
        else:
            aggs.append(F.lit(None).cast("long").alias(f"_bad_{i}"))
    one_row = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_null_{i}").alias("null_count"),
                F.col(f"_bad_{i}").alias("unparsable_count"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return one_row.select(F.col("_rows").alias("row_count"), F.explode(rows).alias("_c")).select(
        F.lit(table).alias("table_name"),
        "_c.column_name",
        F.col("row_count").cast("long").alias("row_count"),
        F.col("_c.null_count").cast("long").alias("null_count"),
        F.col("_c.unparsable_count").cast("long").alias("unparsable_count"),
    )


# --- stage counts ---------------------------------------------------------------


def _stages(one_row: DataFrame, table: str, stages: list[tuple[str, Column]]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(s).alias("stage"), e.cast("long").alias("row_count")) for s, e in stages])
    return one_row.select(F.explode(rows).alias("_s")).select(
        F.lit(table).alias("table_name"), "_s.stage", "_s.row_count"
    )


def dimension_stage_counts(clean: DataFrame, key: str, limits: Mapping[str, int | None], table: str) -> DataFrame:
    """read / quarantined / duplicate / stored for one dimension source, in one pass."""
    reason = rejection_reason(key, limits)
    agg = clean.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(reason.isNotNull()).alias("quarantined"),
        F.count_distinct(F.when(reason.isNull(), F.col(key))).alias("stored"),
    )
    return _stages(
        agg,
        table,
        [
            ("read", F.col("read")),
            ("quarantined", F.col("quarantined")),
            ("duplicate", F.col("read") - F.col("quarantined") - F.col("stored")),
            ("stored", F.col("stored")),
        ],
    )


def sales_stage_counts(typed_sales: DataFrame, dim_articles: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """read / clean / orphan / quarantined / stored for sales, plus stored dates."""
    flagged = with_key_flags(typed_sales, dim_articles, dim_customers)
    complete = (
        F.col("transaction_date").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("article_id").isNotNull()
        & F.col("price").isNotNull()
    )
    known = F.col("known_customer") & F.col("known_article")
    agg = flagged.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(complete).alias("clean"),
        F.count_if(complete & ~known).alias("orphan"),
        F.count_if(complete & known & ~price_fits()).alias("quarantined"),
        F.count_if(complete & known & price_fits()).alias("stored"),
        F.count_distinct(F.when(complete, F.col("transaction_date"))).alias("dates"),
    )
    sales = _stages(
        agg,
        "transactions",
        [(s, F.col(s)) for s in ("read", "clean", "orphan", "quarantined", "stored")],
    )
    return sales.unionByName(_stages(agg, "dates", [("stored", F.col("dates"))]))


def load_stage_counts(
    clean_articles: DataFrame,
    clean_customers: DataFrame,
    typed_sales: DataFrame,
    dim_articles: DataFrame,
    dim_customers: DataFrame,
) -> DataFrame:
    """Row counts at each stage of a warehouse build, per source."""
    return (
        dimension_stage_counts(clean_articles, "article_id", ARTICLE_TEXT_LIMITS, "articles")
        .unionByName(dimension_stage_counts(clean_customers, "customer_id", CUSTOMER_TEXT_LIMITS, "customers"))
        .unionByName(sales_stage_counts(typed_sales, dim_articles, dim_customers))
    )
