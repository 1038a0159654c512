"""A warehouse folder of Parquet tables with an append-only commit log.

Every write lands in its own `load_id=<id>` partition of a table (the fact also
under `sale_month=yyyy-MM`), and nothing is visible until a row for that load is
appended to the `_loads` log. Readers take the newest committed full build plus
the increments committed on top of it, and prune every other partition.

This gives three properties without deleting anything:
  * the previous build stays readable until all four new tables are written;
  * a load interrupted at any point (lost executors, a killed driver) leaves only
    uncommitted partitions that no reader sees, and a rerun writes a new load;
  * a delivery is applied at most once: the log records which were applied.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from loomstar.plans.star import Warehouse

LOG_TABLE = "_loads"
LOG_SCHEMA = (
    "load_id string, kind string, parent string, batch_id bigint, "
    "max_sale_id bigint, committed_at timestamp"
)

# Stored column types of the warehouse tables (load_id is the partition column).
TABLE_SCHEMAS = {
    "dim_articles": (
        "article_id string, product_code string, prod_name string, product_type_no int, "
        "product_type_name string, product_group_name string, graphical_appearance_no int, "
        "graphical_appearance_name string, colour_group_code string, colour_group_name string, "
        "perceived_colour_value_name string, perceived_colour_master_name string, "
        "department_no int, department_name string, index_code string, index_name string, "
        "index_group_no int, index_group_name string, section_no int, section_name string, "
        "garment_group_no int, garment_group_name string, detail_desc string, batch_id bigint, "
        "load_id string"
    ),
    "dim_customers": (
        "customer_id string, fn double, active double, club_member_status string, "
        "fashion_news_frequency string, age double, postal_code string, age_group string, "
        "batch_id bigint, load_id string"
    ),
    "dim_date": (
        "date_id date, year int, quarter int, month int, month_name string, week int, "
        "day_of_week int, day_name string, is_weekend boolean, load_id string"
    ),
    "fact_sales": (
        "sale_id bigint, customer_id string, article_id string, transaction_date date, "
        "price decimal(10,4), sales_channel int, source_file string, line_no bigint, "
        "batch_id bigint, sale_month string, load_id string"
    ),
    "quarantine_sales": (
        "batch_id bigint, arrived_at timestamp, line_no bigint, t_dat string, customer_id string, article_id string, "
        "price string, sales_channel_rcd string, reason string, load_id string"
    ),
}

# Dimension lines set aside keep their columns, with their place and the reason.
for _name in ("articles", "customers"):
    TABLE_SCHEMAS[f"quarantine_{_name}"] = TABLE_SCHEMAS[f"dim_{_name}"].replace(
        "load_id string", "line_no bigint, reason string, load_id string"
    )


@dataclass(frozen=True)
class LoadState:
    """What a reader sees: the current build and the increments committed on it."""

    build: str | None
    increments: tuple[str, ...]
    applied_batches: frozenset[int]
    max_sale_id: int
    retries: tuple[str, ...] = ()
    """Those of the increments that loaded sales out of the quarantine."""

    @property
    def loads(self) -> list[str]:
        return ([self.build] if self.build else []) + list(self.increments)


class WarehouseStore:
    """Tables under one root folder, published through the `_loads` log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    @staticmethod
    def new_load_id(kind: str) -> str:
        """A unique, time-ordered load id."""
        return f"{kind}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    # --- writing --------------------------------------------------------------

    def write(self, table: str, df: DataFrame, load_id: str, partition_by: Sequence[str] = ()) -> None:
        """Append `df` as load `load_id` of `table` (invisible until committed)."""
        (
            df.withColumn("load_id", F.lit(load_id))
            .write.mode("append")
            .option("compression", "zstd")
            .partitionBy(*partition_by, "load_id")
            .parquet(self.path(table))
        )

    def stage(self, df: DataFrame, load_id: str, name: str) -> DataFrame:
        """Write rows that several tables of a load are made of, and read them back."""
        path = f"{self.root}/_staging/{load_id}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(
        self,
        load_id: str,
        kind: str,
        parent: str | None = None,
        batches: Iterable[int] = (),
        max_sale_id: int = 0,
    ) -> None:
        """Publish a load: one log row per applied delivery (or one row for none)."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        ids = list(batches) or [None]
        rows = [(load_id, kind, parent, b, int(max_sale_id), now) for b in ids]
        log = self.spark.createDataFrame(rows, LOG_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(self.path(LOG_TABLE))

    # --- reading --------------------------------------------------------------

    def state(self) -> LoadState:
        """The committed loads a reader uses. The log is small: one row per load."""
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).parquet(self.path(LOG_TABLE)).collect()
        except AnalysisException:
            rows = []
        builds = sorted({r.load_id for r in rows if r.kind == "build"})
        if not builds:
            return LoadState(None, (), frozenset(), 0)
        build = builds[-1]
        on_top = [r for r in rows if r.kind in ("increment", "retry") and r.parent == build]
        increments = tuple(sorted({r.load_id for r in on_top}))
        batches = frozenset(r.batch_id for r in on_top if r.batch_id is not None)
        current = [r.max_sale_id for r in rows if r.load_id == build or r.load_id in increments]
        retries = tuple(sorted({r.load_id for r in on_top if r.kind == "retry"}))
        return LoadState(build, increments, batches, max(current or [0]), retries)

    def read(self, table: str, loads: Sequence[str]) -> DataFrame:
        """The committed rows of `table` for `loads` (partition-pruned)."""
        reader = self.spark.read.schema(TABLE_SCHEMAS[table]) if table in TABLE_SCHEMAS else self.spark.read
        try:
            df = reader.parquet(self.path(table))
        except AnalysisException:
            if table not in TABLE_SCHEMAS:
                raise
            df = self.spark.createDataFrame([], TABLE_SCHEMAS[table])
        return df.where(F.col("load_id").isin(list(loads))).drop("load_id")

    def quarantined_sales(self, state: LoadState | None = None) -> DataFrame:
        """The sales lines that are set aside now: all that were, less those loaded since."""
        state = state or self.state()
        aside = self.read("quarantine_sales", state.loads)
        if not state.retries:
            return aside
        loaded = self.read("fact_sales", state.retries).select(F.col("batch_id").alias("_batch"), F.col("line_no").alias("_line"))
        same = F.col("batch_id").eqNullSafe(F.col("_batch")) & (F.col("line_no") == F.col("_line"))
        return aside.join(loaded, same, "left_anti")

    def current(self, state: LoadState | None = None) -> Warehouse:
        """The four published tables (dimensions keep batch_id; fact keeps lineage)."""
        state = state or self.state()
        loads = state.loads
        return Warehouse(
            self.read("dim_articles", loads),
            self.read("dim_customers", loads),
            self.read("dim_date", loads),
            self.read("fact_sales", loads),
        )
