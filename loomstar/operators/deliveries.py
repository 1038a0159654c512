"""New data delivered after the history: dimension appends, sales, audits.

A delivery is a numbered batch of rows across three files (articles, customers,
sales), all stamped with its `batch_id` and arrival time. A delivery may be sent
more than once; a row is identified by (batch_id, line_no) and its copies are
identical, so every job first keeps one copy per identity.

Deliveries take effect in arrival order (arrived_at, then batch_id). Rather than
looping over deliveries on the driver, the order is carried as data: each row
knows its delivery's position, so "was this key added by an earlier delivery?" is
one join and a comparison, whatever the number of deliveries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstar.functions.packing import packed, unpacked
from loomstar.functions.parsing import parse_date
from loomstar.operators.cleaning import CUSTOMER_CLEAN_COLUMNS, clean_articles, clean_customers
from loomstar.operators.dimensions import ARTICLE_TEXT_LIMITS, CUSTOMER_TEXT_LIMITS, split_valid
from loomstar.operators.ordering import DEFAULT_BLOCK_ROWS, number_rows, position_block
from loomstar.sources.tables import ARTICLE_COLUMNS, TRANSACTION_COLUMNS

IDENTITY = ("batch_id", "line_no")


def one_copy(delivered: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no): repeated copies of a delivery collapse."""
    return delivered.dropDuplicates(list(IDENTITY))


def delivery_position() -> Column:
    """Sortable position of a row's delivery: (arrived_at, batch_id)."""
    return F.struct(F.col("arrived_at").alias("arrived_at"), F.col("batch_id").alias("batch_id"))


def keys_also_in(dim: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """The dimension's keys that occur in `delivered`.

    A delivery is small next to a dimension that grows with the history. Semi-
    joining the dimension's keys with the delivery's distinct keys (a small side,
    broadcast at run time) means the following join touches only those keys
    instead of shuffling the whole dimension for every delivery.
    """
    short = packed(key).alias(key)
    found = dim.select(short).join(delivered.select(short).distinct(), key, "left_semi")
    return found.select(unpacked(key).alias(key))


def _append_new(
    dim: DataFrame,
    delivered_clean: DataFrame,
    key: str,
    columns: Sequence[str],
    limits: Mapping[str, int | None],
) -> DataFrame:
    """Delivered rows whose key the dimension lacks, first delivered row per key.

    Returns `columns` plus batch_id and `added_at` (the adding delivery's position).
    """
    valid, _ = split_valid(delivered_clean, key, limits)
    new = valid.join(keys_also_in(dim, valid, key), key, "left_anti")
    order = F.struct(F.col("arrived_at"), F.col("batch_id"), F.col("line_no"))
    payload = F.struct(*[F.col(c) for c in columns if c != key], F.col("batch_id"), F.col("arrived_at"))
    first = new.groupBy(key).agg(F.min_by(payload, order).alias("_first"))
    return first.select(key, "_first.*").select(
        *columns,
        "batch_id",
        F.struct(F.col("arrived_at").alias("arrived_at"), F.col("batch_id").alias("batch_id")).alias("added_at"),
    )


def added_articles(dim_articles: DataFrame, article_updates: DataFrame) -> DataFrame:
    """Delivered articles whose padded key is new: first delivered row per key."""
    delivered = clean_articles(one_copy(article_updates))
    return _append_new(dim_articles, delivered, "article_id", ARTICLE_COLUMNS, ARTICLE_TEXT_LIMITS)


def added_customers(dim_customers: DataFrame, customer_updates: DataFrame) -> DataFrame:
    """Delivered customers whose key is new: first delivered row per key."""
    delivered = clean_customers(one_copy(customer_updates))
    return _append_new(
        dim_customers, delivered, "customer_id", CUSTOMER_CLEAN_COLUMNS, CUSTOMER_TEXT_LIMITS
    )


def rejected_articles(article_updates: DataFrame) -> DataFrame:
    """Delivered articles that cannot be stored, each line once, with a reason."""
    return split_valid(clean_articles(one_copy(article_updates)), "article_id", ARTICLE_TEXT_LIMITS)[1]


def rejected_customers(customer_updates: DataFrame) -> DataFrame:
    """Delivered customers that cannot be stored, each line once, with a reason."""
    return split_valid(clean_customers(one_copy(customer_updates)), "customer_id", CUSTOMER_TEXT_LIMITS)[1]


def appended_dimension(dim: DataFrame, added: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The dimension unchanged (batch_id NULL) plus the added rows with their batch_id."""
    base = dim.select(*columns, F.lit(None).cast("long").alias("batch_id"))
    return base.unionByName(added.select(*columns, "batch_id"))


def prepend_transactions(
    history: DataFrame,
    delivered: DataFrame,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """History and delivered sales as one source, newest delivery first.

    source_rank runs 1..N: delivered rows by arrived_at descending, batch_id
    descending, line_no ascending (each newer delivery in front, as if prepended
    to the file), then history rows by line_no. Each delivered line counts once.
    """
    raw_cols = [F.col(c) for c in TRANSACTION_COLUMNS]
    new = one_copy(delivered).select(
        F.lit(0).alias("_part"),
        F.unix_micros(F.col("arrived_at").cast("timestamp")).alias("_arrival"),
        "batch_id",
        "line_no",
        *raw_cols,
    )
    old = history.select(
        F.lit(1).alias("_part"),
        F.lit(None).cast("long").alias("_arrival"),
        F.lit(None).cast("long").alias("batch_id"),
        "line_no",
        *raw_cols,
    )
    both = new.unionByName(old)
    ranked = number_rows(
        both,
        order=[F.col("line_no").asc()],
        blocks=[
            (F.col("_part"), True),
            (F.coalesce(F.col("_arrival"), F.lit(0)), False),
            (F.coalesce(F.col("batch_id"), F.lit(0)), False),
            (position_block("line_no", block_rows), True),
        ],
        name="source_rank",
        keep=keep,
    )
    return ranked.select("source_rank", "batch_id", "line_no", *TRANSACTION_COLUMNS)


def in_front_of_history(history: DataFrame, delivered: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The lines of `prepend_transactions` in the same order, numbered by `line_no`, without moving the history.

    Only delivered lines are numbered anew. The line numbers of the history are raised by their
    count, so a gap in them stays a gap.
    """
    new = prepend_transactions(history.limit(0), delivered, block_rows)
    count = delivered.select(*IDENTITY).distinct().count()
    return new.select(F.col("source_rank").alias("line_no"), *TRANSACTION_COLUMNS).unionByName(
        history.select((F.col("line_no") + F.lit(count)).alias("line_no"), *TRANSACTION_COLUMNS)
    )


def late_arrival_profile(transaction_batches: DataFrame) -> DataFrame:
    """Per delivery: dated sales by lateness (arrival day minus sale day)."""
    lines = one_copy(transaction_batches).select(
        "batch_id",
        "arrived_at",
        F.datediff(F.to_date("arrived_at"), parse_date("t_dat")).alias("_delay"),
    )
    d = F.col("_delay")
    agg = lines.groupBy("batch_id").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("sale_rows"),
        F.count_if(d.isNull()).alias("undated"),
        F.count_if(d.between(0, 1)).alias("on_time"),
        F.count_if(d > 1).alias("late"),
        F.count_if(d < 0).alias("future"),
        F.max(d).alias("max_delay_days"),
    )
    return agg.select(
        "batch_id",
        F.col("arrived_at").cast("timestamp").alias("arrived_at"),
        *[F.col(c).cast("long").alias(c) for c in ("sale_rows", "undated", "on_time", "late", "future")],
        F.col("max_delay_days").cast("int").alias("max_delay_days"),
    )


def orphan_resolution(
    foreign_key_rows: DataFrame, new_articles: DataFrame, new_customers: DataFrame
) -> DataFrame:
    """History sales with unknown keys that the delivered dimension rows make loadable."""
    cust = new_customers.select("customer_id", F.col("batch_id").alias("_cust_batch"))
    art = new_articles.select("article_id", F.col("batch_id").alias("_art_batch"))
    joined = foreign_key_rows.join(cust, "customer_id", "left").join(art, "article_id", "left")
    resolved = (~F.col("missing_customer") | F.col("_cust_batch").isNotNull()) & (
        ~F.col("missing_article") | F.col("_art_batch").isNotNull()
    )
    return joined.where(resolved).select(
        "line_no",
        "customer_id",
        "article_id",
        F.when(F.col("missing_customer"), F.col("_cust_batch")).alias("customer_batch_id"),
        F.when(F.col("missing_article"), F.col("_art_batch")).alias("article_batch_id"),
    )


def delivery_audit(
    article_updates: DataFrame,
    customer_updates: DataFrame,
    transaction_batches: DataFrame,
    loaded_per_batch: DataFrame,
) -> DataFrame:
    """Per delivery: copies received, rows per file, sales loaded and rejected.

    `loaded_per_batch` has (batch_id, sales_loaded) from the incremental load.
    """

    def per_file(df: DataFrame, rows: str) -> DataFrame:
        per_line = df.groupBy("batch_id", "line_no").agg(
            F.count(F.lit(1)).alias("_copies"), F.max("arrived_at").alias("arrived_at")
        )
        return per_line.groupBy("batch_id").agg(
            F.max("arrived_at").alias("arrived_at"),
            F.max("_copies").alias("copies"),
            F.count(F.lit(1)).alias(rows),
        )

    files = [
        per_file(article_updates, "article_rows"),
        per_file(customer_updates, "customer_rows"),
        per_file(transaction_batches, "sale_rows"),
    ]
    stacked = files[0].unionByName(files[1], allowMissingColumns=True).unionByName(
        files[2], allowMissingColumns=True
    )
    per_batch = stacked.groupBy("batch_id").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.max("copies").alias("copies"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("article_rows", "customer_rows", "sale_rows")],
    )
    audited = per_batch.join(loaded_per_batch, "batch_id", "left").withColumn(
        "sales_loaded", F.coalesce(F.col("sales_loaded"), F.lit(0))
    )
    return audited.select(
        "batch_id",
        F.col("arrived_at").cast("timestamp").alias("arrived_at"),
        F.col("copies").cast("long").alias("copies"),
        *[F.col(c).cast("long").alias(c) for c in ("article_rows", "customer_rows", "sale_rows")],
        F.col("sales_loaded").cast("long").alias("sales_loaded"),
        (F.col("sale_rows") - F.col("sales_loaded")).cast("long").alias("sales_rejected"),
    )


def in_arrival_order(
    history: DataFrame,
    delivered: DataFrame,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """History lines followed by one copy of each delivered line, renumbered.

    The new `line_no` runs 1..N: history in its own line order, then deliveries by
    arrived_at, batch_id and line_no. Taking the first valid line per key over
    this sequence keeps every stored key's row and adds each new key's earliest
    delivered row, exactly as appending deliveries to the dimension does.
    """
    value_cols = [c for c in history.columns if c not in ("line_no", "batch_id", "arrived_at")]
    new = one_copy(delivered).select(
        F.lit(1).alias("_part"),
        F.unix_micros(F.col("arrived_at").cast("timestamp")).alias("_arrival"),
        F.col("batch_id").alias("_batch"),
        F.col("line_no").alias("_line"),
        *value_cols,
    )
    old = history.select(
        F.lit(0).alias("_part"),
        F.lit(0).cast("long").alias("_arrival"),
        F.lit(0).cast("long").alias("_batch"),
        F.col("line_no").alias("_line"),
        *value_cols,
    )
    ranked = number_rows(
        new.unionByName(old),
        order=[F.col("_line").asc()],
        blocks=[
            (F.col("_part"), True),
            (F.col("_arrival"), True),
            (F.col("_batch"), True),
            (position_block("_line", block_rows), True),
        ],
        name="line_no",
    )
    return ranked.select(*value_cols, "line_no")
