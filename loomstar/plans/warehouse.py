"""Whole jobs over a stored warehouse: full build, sampled build, refresh with
new data, report export, and the restartable incremental load of deliveries.

A build looks up every distinct key of the sales once and writes the keys that are
unknown. It then writes the rejected sales to the quarantine. Their places tell how many
lines each part of the source stores, so the other sales are moved only once, for their
gapless sale_ids and their files alike, and written only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loomstar.functions.packing import packed, unpacked
from loomstar.functions.parsing import parse_date
from loomstar.operators.checks import (
    SALES_REJECT_COLUMNS,
    raw_reject_rows,
    reject_reason,
    stored_key_violations,
)
from loomstar.operators.cleaning import CUSTOMER_CLEAN_COLUMNS, typed_transactions
from loomstar.operators.deliveries import (
    added_articles,
    added_customers,
    one_copy,
    rejected_articles,
    rejected_customers,
)
from loomstar.operators.dimensions import DATE_COLUMNS, date_rows
from loomstar.operators.fact import (
    FACT_COLUMNS,
    absent_keys,
    price_fits,
    sale_month,
    stored_price,
    with_absent_flags,
    with_key_flags,
)
from loomstar.operators.increments import apply_sales
from loomstar.operators.ordering import number_rows, position_block
from loomstar.plans import reports
from loomstar.plans.star import Star, build_star, sales_enriched
from loomstar.sources.csv_files import read_csv_source
from loomstar.sources.sinks import ReportFolder
from loomstar.sources.tables import (
    ARTICLE_COLUMNS,
    ARTICLE_REQUIRED,
    CUSTOMER_COLUMNS,
    CUSTOMER_REQUIRED,
    TRANSACTION_COLUMNS,
    TRANSACTION_REQUIRED,
    conform,
)
from loomstar.sources.warehouse_store import WarehouseStore

HEAD_SAMPLE_ROWS = 50_000
STAGE_SCHEMA = "table_name string, stage string, row_count bigint"
FILE_LINES = 1 << 20
"""Source lines whose sales of one month share a file, and which one task numbers; about 30 MB."""
EXPORT_SCHEMA = "report_name string, row_count bigint"

CLEAN_REASONS = ("bad_date", "missing_customer", "missing_article", "bad_price")
ORPHAN_REASONS = ("unknown_customer", "unknown_article")


class ConstraintViolation(RuntimeError):
    """A stored dimension would hold a NULL or repeated key."""


@dataclass(frozen=True)
class BuildResult:
    store: WarehouseStore
    load_id: str
    stage_counts: DataFrame


def head_sample(transactions: DataFrame, rows: int = HEAD_SAMPLE_ROWS) -> DataFrame:
    """The `rows` raw sales lines with the smallest line_no (a top-k, not a random sample)."""
    return transactions.orderBy(F.col("line_no").asc()).limit(rows)


def _counted(df: DataFrame, name: str, *metrics) -> tuple[DataFrame, Observation]:
    """`df` with an observation that records its row count (and `metrics`) when written."""
    seen = Observation(name)
    return df.observe(seen, F.count(F.lit(1)).alias("rows"), *metrics), seen


def build_dimensions(spark: SparkSession, star: Star, root: str) -> WarehouseStore:
    """Build and publish only the two entity dimensions (for dimension-only streams)."""
    store = WarehouseStore(spark, root)
    load = store.new_load_id("build")
    no_batch = F.lit(None).cast("long").alias("batch_id")
    store.write("dim_articles", star.dim_articles.select("*", no_batch), load)
    store.write("quarantine_articles", star.article_rejects.select(*ARTICLE_COLUMNS, no_batch, "line_no", "reason"), load)
    store.write("dim_customers", star.dim_customers.select("*", no_batch), load)
    store.write("quarantine_customers", star.customer_rejects.select(*CUSTOMER_CLEAN_COLUMNS, no_batch, "line_no", "reason"), load)
    store.commit(load, "build")
    return store


def in_files(fact: DataFrame) -> DataFrame:
    """Sales dealt so that each month has one file for every FILE_LINES source lines, whatever the number of tasks."""
    return fact.repartition("sale_month", F.floor(F.col("line_no") / FILE_LINES))


def store_sales(
    store: WarehouseStore,
    load: str,
    typed_sales: DataFrame,
    dim_articles: DataFrame,
    dim_customers: DataFrame,
    file_lines: int = FILE_LINES,
) -> dict[str, int]:
    """Write the sales quarantine and the fact of one build; return the number of lines by reject reason, None if stored.

    Rejected lines are few and keep their source text. All other lines are moved once, to the task
    that numbers the sales of their `file_lines` source lines and writes them by month.
    """
    flagged = with_absent_flags(
        typed_sales,
        store.stage(absent_keys(typed_sales, dim_articles, "article_id"), load, "absent_articles"),
        store.stage(absent_keys(typed_sales, dim_customers, "customer_id"), load, "absent_customers"),
    ).withColumn("reason", reject_reason(F.col("known_customer"), F.col("known_article")))
    no_batch, no_arrival = F.lit(None).cast("long").alias("batch_id"), F.lit(None).cast("timestamp").alias("arrived_at")
    store.write("quarantine_sales", raw_reject_rows(flagged).select(no_batch, no_arrival, *SALES_REJECT_COLUMNS), load)

    block = position_block("line_no", file_lines)
    lines = typed_sales.groupBy(block.alias("block")).agg(F.count(F.lit(1)).alias("lines"))
    rejected = store.read("quarantine_sales", [load]).groupBy(block.alias("block"), "reason").agg(F.count(F.lit(1)).alias("lines"))
    # The lines of each block by reason; those without one are all lines less the rejected ones.
    stored = lines.unionByName(rejected.select("block", (-F.col("lines")).alias("lines"))).groupBy("block").agg(F.sum("lines").alias("lines"))
    sizes = store.stage(rejected.unionByName(stored.withColumn("reason", F.lit(None).cast("string"))), load, "block_sizes")

    fact = number_rows(
        flagged.where(F.col("reason").isNull()).withColumns({"customer_id": packed("customer_id"), "price": stored_price()}),
        order=[F.col("line_no").asc()],
        blocks=[(block, True)],
        name="sale_id",
        sizes=sizes.where(F.col("reason").isNull()).select("block", "lines"),
    )
    fact = fact.withColumn("customer_id", unpacked("customer_id"))
    fact = fact.select(*FACT_COLUMNS, "line_no", no_batch, sale_month().alias("sale_month"))
    store.write("fact_sales", fact, load, partition_by=("sale_month",))
    return {r["reason"]: r["lines"] for r in sizes.groupBy("reason").agg(F.sum("lines").alias("lines")).collect()}


def build_warehouse(spark: SparkSession, star: Star, root: str) -> BuildResult:
    """Build and publish the four tables of `star` under `root`; return stage counts.

    Row counts are observed while the tables are written, so counting costs no
    extra pass over the data.
    """
    store = WarehouseStore(spark, root)
    load = store.new_load_id("build")
    no_batch = F.lit(None).cast("long").alias("batch_id")

    dim_a_rows, seen_dim_a = _counted(star.dim_articles.select("*", no_batch), "dim_articles")
    rej_a, seen_rej_a = _counted(star.article_rejects.select(*ARTICLE_COLUMNS, no_batch, "line_no", "reason"), "quarantine_articles")
    dim_c_rows, seen_dim_c = _counted(star.dim_customers.select("*", no_batch), "dim_customers")
    rej_c, seen_rej_c = _counted(star.customer_rejects.select(*CUSTOMER_CLEAN_COLUMNS, no_batch, "line_no", "reason"), "quarantine_customers")
    store.write("dim_articles", dim_a_rows, load)
    store.write("quarantine_articles", rej_a, load)
    store.write("dim_customers", dim_c_rows, load)
    store.write("quarantine_customers", rej_c, load)
    dim_a = store.read("dim_articles", [load])
    dim_c = store.read("dim_customers", [load])
    for dim, key in ((dim_a, "article_id"), (dim_c, "customer_id")):
        if stored_key_violations(dim, key).limit(1).count():
            raise ConstraintViolation(f"{key} would not be a key of its dimension")

    sales = store_sales(store, load, star.typed_sales, dim_a, dim_c)
    unclean, orphan = (sum(sales.get(r, 0) for r in reasons) for reasons in (CLEAN_REASONS, ORPHAN_REASONS))
    lines, stored_sales = sum(sales.values()), sales.get(None, 0)

    # Every cleaned line's day counts, including lines later rejected for keys or price.
    aside = store.read("quarantine_sales", [load]).where(~F.col("reason").isin(*CLEAN_REASONS))
    days = store.read("fact_sales", [load]).select("transaction_date").union(aside.select(parse_date("t_dat")))
    dates, seen_dates = _counted(date_rows(days.toDF("date_id").distinct()), "dim_date")
    store.write("dim_date", dates, load)

    store.commit(load, "build", max_sale_id=stored_sales)

    rows = []
    for table, raw, dim, rej in (
        ("articles", star.raw_articles, seen_dim_a, seen_rej_a),
        ("customers", star.raw_customers, seen_dim_c, seen_rej_c),
    ):
        read, q, stored = raw.count(), rej.get["rows"], dim.get["rows"]
        rows += [(table, "read", read), (table, "quarantined", q), (table, "duplicate", read - q - stored), (table, "stored", stored)]
    rows += [
        ("transactions", "read", lines),
        ("transactions", "clean", lines - unclean),
        ("transactions", "orphan", orphan),
        ("transactions", "quarantined", sales.get("price_out_of_range", 0)),
        ("transactions", "stored", stored_sales),
        ("dates", "stored", seen_dates.get["rows"]),
    ]
    return BuildResult(store, load, spark.createDataFrame(rows, STAGE_SCHEMA))


def write_reports(store: WarehouseStore, location: str | None = None) -> DataFrame:
    """Write the six reports of the published warehouse, in place of the former ones at `location`."""
    counts = _replace_reports(store, ReportFolder(store.spark, location or f"{store.root}/reports"))
    return store.spark.createDataFrame(list(counts.items()), EXPORT_SCHEMA)


def _replace_reports(store: WarehouseStore, folder: ReportFolder) -> dict[str, int]:
    state = store.state()
    return folder.replace(reports.all_reports(store.current(state)), state.loads[-1])


def build_from_files(
    spark: SparkSession,
    articles: str,
    customers: str,
    sales: str,
    root: str,
    channel_column: str = "sales_channel_rcd",
    multi_line: bool = True,
) -> WarehouseStore:
    """Build and store the warehouse and its reports from delimited text files.

    Each source is a file or a folder of files, read in name order; they may lie in different
    places. `channel_column` names the sales column with the channel. With `multi_line` values
    may hold line breaks, and each file is read by one task; without it large files are split.
    Stops before anything is stored if a required column is absent.
    """
    sold = read_csv_source(spark, sales, multi_line)
    channel = channel_column.strip().lower()
    if channel in sold.columns and channel != "sales_channel_rcd":
        sold = sold.drop("sales_channel_rcd").withColumnRenamed(channel, "sales_channel_rcd")
    star = build_star(
        conform(read_csv_source(spark, articles, multi_line), ARTICLE_COLUMNS, ARTICLE_REQUIRED, "articles"),
        conform(read_csv_source(spark, customers, multi_line), CUSTOMER_COLUMNS, CUSTOMER_REQUIRED, "customers"),
        conform(sold, TRANSACTION_COLUMNS, TRANSACTION_REQUIRED, "sales"),
    )
    store = build_warehouse(spark, star, root).store
    write_reports(store)
    return store


def scheduled_run(
    store: WarehouseStore, star: Star, deliveries: Sequence[DataFrame], report_location: str, view: str = "sales_enriched"
) -> DataFrame:
    """Bring a lasting warehouse and its reports up to date.

    Builds the warehouse of `star` only if none is stored, applies the deliveries (articles,
    customers, sales) not yet applied, and replaces the reports if they are older than the
    tables. The enriched sales can then be queried as `view`. Returns the rows of each table and
    report before and after, where a first run counts from its build. A run that dies can be
    repeated; without new deliveries a run changes nothing.
    """
    folder = ReportFolder(store.spark, report_location)
    if store.state().build is None:
        build_warehouse(store.spark, star, store.root)
        _replace_reports(store, folder)

    def sizes() -> dict[str, int]:
        loads = store.state().loads
        tables = {t: store.read(t, loads).count() for t in ("dim_articles", "dim_customers", "dim_date", "fact_sales")}
        return tables | folder.exported()[2]

    before = sizes()
    apply_pending(store, *deliveries)
    if folder.exported()[1] != store.state().loads[-1]:
        _replace_reports(store, folder)
    after = sizes()
    sales_enriched(store.current()).createOrReplaceTempView(view)
    rows = [(name, before.get(name), n) for name, n in after.items()]
    return store.spark.createDataFrame(rows, "object_name string, rows_before bigint, rows_after bigint")


def apply_pending(
    store: WarehouseStore, article_updates: DataFrame, customer_updates: DataFrame, transaction_batches: DataFrame
) -> str | None:
    """Apply the deliveries that the warehouse has not recorded as applied; reads no earlier sales.

    Returns the id of the load, or None if nothing is pending. Every delivery must be complete:
    lines that come later under the same batch_id are taken for copies.
    """
    applied = store.spark.createDataFrame([(b,) for b in store.state().applied_batches], "batch_id bigint")
    tables = [t.join(applied, "batch_id", "left_anti") for t in (article_updates, customer_updates, transaction_batches)]
    ids = tables[0].select("batch_id")
    for table in tables[1:]:
        ids = ids.union(table.select("batch_id"))
    pending = [r.batch_id for r in ids.distinct().collect()]
    return apply_deliveries(store, *tables, whole=pending) if pending else None


def apply_deliveries(
    store: WarehouseStore,
    article_updates: DataFrame,
    customer_updates: DataFrame,
    transaction_batches: DataFrame | None,
    whole: Sequence[int] = (),
) -> str | None:
    """Apply every delivered line not yet applied to the published warehouse.

    With `transaction_batches` None only the dimension rows are applied. `whole` lists the
    deliveries if all of them are new and complete; no earlier lines are then looked up.

    New dimension keys are added (first delivered row per key, in arrival order),
    then every delivered sale not yet stored or quarantined is judged against the
    keys available at its delivery's position and appended or quarantined. One
    load is committed for the whole run. Returns its id, or None if nothing was
    pending. Safe to rerun at any point: an interrupted run commits nothing, and
    lines applied by a committed run are skipped.
    """
    state = store.state()
    if state.build is None:
        raise RuntimeError("no published warehouse to apply deliveries to")
    wh = store.current(state)
    increments = list(state.increments)
    load = store.new_load_id("increment")
    new_a = added_articles(wh.dim_articles, article_updates)
    new_c = added_customers(wh.dim_customers, customer_updates)
    store.write("dim_articles", new_a.select(*ARTICLE_COLUMNS, "batch_id"), load)
    store.write("dim_customers", new_c.select(*CUSTOMER_CLEAN_COLUMNS, "batch_id"), load)
    for table, columns, rejects in (
        ("quarantine_articles", ARTICLE_COLUMNS, rejected_articles(article_updates)),
        ("quarantine_customers", CUSTOMER_CLEAN_COLUMNS, rejected_customers(customer_updates)),
    ):
        known = store.read(table, increments).select("batch_id", "line_no")
        new = rejects.select(*columns, "batch_id", "line_no", "reason")
        store.write(table, new if whole else new.join(known, ["batch_id", "line_no"], "left_anti"), load)

    # Read the added rows back (cutting their lineage) and give each key, also those
    # of earlier loads, the position of the delivery that added it. A key whose delivery
    # is no longer among the updates has been available all along.
    positions = (
        article_updates.select("batch_id", "arrived_at")
        .unionByName(customer_updates.select("batch_id", "arrived_at"))
        .distinct()
    )
    at = F.struct(F.col("arrived_at").alias("arrived_at"), F.col("batch_id").alias("batch_id"))
    added = [*increments, load]
    added_a = store.read("dim_articles", added).join(positions, "batch_id", "left").withColumn("added_at", at)
    added_c = store.read("dim_customers", added).join(positions, "batch_id", "left").withColumn("added_at", at)
    touched = store.read("dim_articles", [load]).select("batch_id")
    for table in ("dim_customers", "quarantine_articles", "quarantine_customers"):
        touched = touched.union(store.read(table, [load]).select("batch_id"))
    if transaction_batches is None:
        return _commit_if_any(store, state, load, touched, appended=0)

    done = (
        store.read("fact_sales", increments).select("batch_id", "line_no")
        .unionByName(store.read("quarantine_sales", increments).select("batch_id", "line_no"))
    )
    sales = one_copy(transaction_batches)
    if not whole:
        sales = sales.join(done, ["batch_id", "line_no"], "left_anti")
    inc = apply_sales(
        store.read("dim_articles", [state.build]),
        store.read("dim_customers", [state.build]),
        wh.dim_date,
        added_a,
        added_c,
        sales,
        first_sale_id=state.max_sale_id + 1,
        keep=lambda judged: store.stage(judged, load, "delivered_sales"),
    )
    store.write("fact_sales", in_files(inc.fact_rows), load, partition_by=("sale_month",))
    store.write("quarantine_sales", inc.rejects.select("batch_id", "arrived_at", *SALES_REJECT_COLUMNS), load)
    store.write("dim_date", inc.new_dates.select(*DATE_COLUMNS), load)

    if whole:
        touched = store.spark.createDataFrame([(b,) for b in whole], "batch_id bigint")
    else:
        for table in ("fact_sales", "quarantine_sales"):
            touched = touched.union(store.read(table, [load]).select("batch_id"))
    return _commit_if_any(store, state, load, touched, appended=store.read("fact_sales", [load]).count())


def _commit_if_any(store: WarehouseStore, state, load: str, touched: DataFrame, appended: int) -> str | None:
    """Commit `load` if it wrote anything; the batch list is metadata, one id per delivery."""
    batches = sorted(r.batch_id for r in touched.distinct().collect())
    if not batches:
        return None
    store.commit(
        load,
        "increment",
        parent=state.build,
        batches=batches,
        max_sale_id=state.max_sale_id + appended,
    )
    return load


def retry_quarantine(store: WarehouseStore) -> DataFrame:
    """Load quarantined sales whose missing customer or article has been stored since.

    They are appended to the fact with the next sale_ids, history first, then deliveries in
    arrival order, and leave the quarantine in the same step. Returns them with batch_id and
    line_no. All other lines stay set aside.
    """
    state = store.state()
    wh = store.current(state)
    orphans = store.quarantined_sales(state).where(F.col("reason").isin(*ORPHAN_REASONS)).drop("reason")
    flagged = with_key_flags(typed_transactions(orphans), wh.dim_articles, wh.dim_customers)
    ready = flagged.where(F.col("known_customer") & F.col("known_article") & price_fits())
    numbered = number_rows(
        ready.withColumn("price", stored_price()),
        order=[F.col("line_no").asc()],
        blocks=[
            (F.col("batch_id").isNotNull(), True),
            (F.coalesce(F.unix_micros("arrived_at"), F.lit(0)), True),
            (F.coalesce("batch_id", F.lit(0)), True),
            (position_block("line_no"), True),
        ],
        name="sale_id",
        start=state.max_sale_id + 1,
    )
    load = store.new_load_id("retry")
    fact = numbered.select(*FACT_COLUMNS, "batch_id", "line_no", sale_month().alias("sale_month"))
    store.write("fact_sales", in_files(fact), load, partition_by=("sale_month",))
    loaded = store.read("fact_sales", [load])
    count = loaded.count()
    if count:
        store.commit(load, "retry", parent=state.build, max_sale_id=state.max_sale_id + count)
    return loaded.select(*FACT_COLUMNS, "batch_id", "line_no")


def quarantine_summary(store: WarehouseStore) -> DataFrame:
    """Lines set aside by the build (batch_id null) and each delivery, by source table and reason."""
    state = store.state()
    parts = [
        store.read(f"quarantine_{table}", state.loads).select(
            "batch_id",
            F.lit(table).alias("table_name"),
            F.when(F.col("reason") == "null_key", "missing_key").otherwise("too_long").alias("reason"),
        )
        for table in ("articles", "customers")
    ]
    sales = store.quarantined_sales(state).select("batch_id", F.lit("transactions").alias("table_name"), "reason")
    every = parts[0].unionByName(parts[1]).unionByName(sales)
    return every.groupBy("batch_id", "table_name", "reason").agg(F.count(F.lit(1)).alias("line_count"))


def appended_sales(store: WarehouseStore) -> DataFrame:
    """Every sale appended by deliveries to the published build."""
    state = store.state()
    fact = store.read("fact_sales", list(state.increments))
    return fact.select(*FACT_COLUMNS, "batch_id", "line_no")
