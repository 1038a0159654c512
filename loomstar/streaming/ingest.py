"""Structured Streaming ingestion of deliveries into a stored warehouse.

Each delivery table is read as a file stream and landed, unchanged, into an
append-only Parquet folder by Spark's file sink, whose commit log makes the
landing exactly-once across restarts. The sales stream then applies what has
landed to the warehouse in `foreachBatch`:

  * dimension streams are landed first, so a delivery's articles and customers
    are present before its sales are judged;
  * every micro-batch applies all landed lines not yet stored or quarantined,
    in arrival order (see `loomstar.plans.warehouse.apply_deliveries`), and
    commits them through the warehouse's load log;
  * a replayed micro-batch finds its lines already applied and adds nothing, and
    repeated copies of a delivery collapse on (batch_id, line_no).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.plans.warehouse import apply_deliveries
from loomstar.sources.tables import (
    ARTICLE_COLUMNS,
    CUSTOMER_COLUMNS,
    TRANSACTION_COLUMNS,
    conform,
    read_table,
)
from loomstar.sources.warehouse_store import WarehouseStore

DELIVERY_TABLES = {
    "article_updates": ARTICLE_COLUMNS,
    "customer_updates": CUSTOMER_COLUMNS,
    "transaction_batches": TRANSACTION_COLUMNS,
}


@dataclass(frozen=True)
class StreamPaths:
    """Folders a streaming ingest keeps: landed rows and stream checkpoints."""

    root: str

    def landed(self, table: str) -> str:
        return f"{self.root}/landed/{table}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def delivery_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """A stream over the delivery table `<folder>/<table>.parquet`, one file or a folder.

    Files that are added to the folder later are picked up by the next run.
    """
    schema = read_table(spark, folder, table).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A pattern may match a single file, where a plain path must be a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{table}.parque[t]")


def land(spark: SparkSession, folder: str, table: str, paths: StreamPaths) -> None:
    """Land every new row of a delivery table, exactly once, then stop."""
    query = (
        delivery_stream(spark, folder, table)
        .writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint(f"land_{table}"))
        .trigger(availableNow=True)
        .start(paths.landed(table))
    )
    query.awaitTermination()


def landed(spark: SparkSession, paths: StreamPaths, table: str) -> DataFrame:
    """The landed rows of a delivery table, conformed (only committed files are read)."""
    raw = spark.read.parquet(paths.landed(table))
    return conform(raw, DELIVERY_TABLES[table], source=table)


def _apply_dimensions(spark: SparkSession, store: WarehouseStore, paths: StreamPaths) -> None:
    """Add every landed article and customer that is new, also from deliveries without sales."""
    articles, customers = (landed(spark, paths, t) for t in ("article_updates", "customer_updates"))
    apply_deliveries(store, articles, customers, None)


def ingest_deliveries(
    spark: SparkSession,
    folder: str,
    store: WarehouseStore,
    paths: StreamPaths,
    max_files_per_batch: int | None = None,
    after_apply: Callable[[], None] | None = None,
) -> None:
    """Stream the three delivery tables into the published warehouse of `store`.

    Restartable: rerunning resumes every stream from its checkpoint; lines
    already applied are skipped, so a replayed micro-batch adds nothing.
    """
    for table in DELIVERY_TABLES:
        land(spark, folder, table, paths)

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            apply_deliveries(
                store,
                landed(spark, paths, "article_updates"),
                landed(spark, paths, "customer_updates"),
                conform(batch, TRANSACTION_COLUMNS, source="transaction_batches"),
            )
        finally:
            batch.unpersist()
        if after_apply is not None:
            after_apply()

    schema = spark.read.parquet(paths.landed("transaction_batches")).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    query = (
        reader.parquet(paths.landed("transaction_batches"))
        .writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", paths.checkpoint("apply_transaction_batches"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    _apply_dimensions(spark, store, paths)


def ingest_dimensions(spark: SparkSession, folder: str, store: WarehouseStore, paths: StreamPaths) -> None:
    """Stream only the article and customer deliveries into the dimensions.

    Both tables are landed exactly once; then every landed row not yet added is applied.
    """
    for table in ("article_updates", "customer_updates"):
        land(spark, folder, table, paths)
    _apply_dimensions(spark, store, paths)


def appended_rows(store: WarehouseStore) -> DataFrame:
    """All sales appended to the published build, with their delivery lineage."""
    from loomstar.plans.warehouse import appended_sales

    return appended_sales(store)


def added_keys(store: WarehouseStore) -> DataFrame:
    """Keys added to the two dimensions by deliveries: (table_name, key_value, batch_id)."""
    state = store.state()
    inc = list(state.increments)
    arts = store.read("dim_articles", inc).select(
        F.lit("articles").alias("table_name"), F.col("article_id").alias("key_value"), "batch_id"
    )
    custs = store.read("dim_customers", inc).select(
        F.lit("customers").alias("table_name"), F.col("customer_id").alias("key_value"), "batch_id"
    )
    return arts.unionByName(custs)
