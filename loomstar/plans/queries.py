"""Named jobs over a folder of raw tables, each a function of (spark, folder).

These are the entry points a scheduler or notebook calls. Each one reads the raw
tables it needs from `folder` and returns a DataFrame; jobs that store tables or
files do so in the session's workspace (see `loomstar.sources.store`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.operators import approx, checks, cleaning, deliveries
from loomstar.operators.cleaning import CUSTOMER_CLEAN_COLUMNS, TRANSACTION_CLEAN_COLUMNS
from loomstar.operators.dimensions import DATE_COLUMNS
from loomstar.operators.fact import FACT_COLUMNS
from loomstar.operators.history import customer_history
from loomstar.plans import behaviour, reports, warehouse
from loomstar.plans.star import build_star, star_from_folder
from loomstar.sources.sinks import CSV_OPTIONS, write_report_csv
from loomstar.sources.store import new_run_folder
from loomstar.sources.tables import (
    ARTICLE_COLUMNS,
    raw_articles,
    raw_customers,
    raw_transactions,
    read_table,
)


# --- cleaning -------------------------------------------------------------------


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales lines with date, customer, article and price present."""
    return cleaning.clean_transactions(raw_transactions(spark, folder)).select(*TRANSACTION_CLEAN_COLUMNS)


def clean_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue lines with padded keys, parsed codes and 'Unknown' for missing text."""
    return cleaning.clean_articles(raw_articles(spark, folder))


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer lines with parsed numbers, age bands and 'Unknown' labels."""
    return cleaning.clean_customers(raw_customers(spark, folder))


# --- star tables ----------------------------------------------------------------


def _written(spark: SparkSession, **tables: DataFrame) -> DataFrame:
    """Write tables to one new folder of the workspace, each under its name; read back the first."""
    root = new_run_folder(spark, next(iter(tables)))
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/{name}")
    name, rows = next(iter(tables.items()))
    return spark.read.schema(rows.schema).parquet(f"{root}/{name}")


def dim_articles_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the article dimension (first valid line per padded key) and its quarantine."""
    star = build_star(raw_articles(spark, folder), None, None)
    return _written(spark, dim_articles=star.dim_articles, quarantine_articles=star.article_rejects)


def dim_customers_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer dimension (first valid line per key) and its quarantine."""
    star = build_star(None, raw_customers(spark, folder), None)
    return _written(spark, dim_customers=star.dim_customers, quarantine_customers=star.customer_rejects)


def dim_date_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the date dimension over every distinct cleaned sale day."""
    star = build_star(None, None, raw_transactions(spark, folder))
    return _written(spark, dim_date=star.dim_date.select(*DATE_COLUMNS))


def fact_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales fact, by month with gapless sale_id in line order, and the sales quarantine."""
    star = star_from_folder(spark, folder)
    store = warehouse.WarehouseStore(spark, new_run_folder(spark, "fact_sales"))
    load = store.new_load_id("build")
    warehouse.store_sales(store, load, star.typed_sales, star.dim_articles, star.dim_customers)
    return store.read("fact_sales", [load]).select(*FACT_COLUMNS)


def sales_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row with its day, article and customer attributes."""
    from loomstar.plans.star import sales_enriched as enrich

    return enrich(_built(spark, folder).store.current())


# --- reports --------------------------------------------------------------------


def _report_file(report: DataFrame) -> DataFrame:
    """Write a report as one delimited file with a header, in its order, and read it back."""
    spark = report.sparkSession
    path = new_run_folder(spark, "report")
    write_report_csv(report, path)
    return spark.read.schema(report.schema).options(**CSV_OPTIONS).csv(path)


def category_price_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean unit price, sales count and revenue per index group per year."""
    return _report_file(reports.category_price_by_year(star_from_folder(spark, folder).article_reports()))


def top_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best-selling articles by units."""
    return _report_file(reports.top_articles(star_from_folder(spark, folder).article_reports()))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, buyers, revenue and mean price per month with sales."""
    return _report_file(reports.monthly_trend(star_from_folder(spark, folder).warehouse()))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers, units, revenue and mean spend per age band and club status."""
    return _report_file(reports.customer_segments(star_from_folder(spark, folder).warehouse()))


def channel_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, revenue and mean price per department and channel."""
    return _report_file(reports.channel_by_department(star_from_folder(spark, folder).article_reports()))


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer: units and lifetime value with segment labels."""
    wh = star_from_folder(spark, folder).warehouse()
    return reports.lifetime_summary_columns(reports.customer_lifetime_summary(wh))


def customer_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: buyers, mean units and value, repeat and loyal buyers."""
    return _report_file(reports.customer_loyalty(star_from_folder(spark, folder).warehouse()))


def customer_loyalty_for_year(spark: SparkSession, folder: str, year: int = 2020) -> DataFrame:
    """The loyalty report over one calendar year's sales (default 2020)."""
    return reports.customer_loyalty_for_year(star_from_folder(spark, folder).warehouse(), year)


def report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts checked against the fact and each other."""
    return reports.report_reconciliation(_built(spark, folder).store.current())


# --- how customers buy ----------------------------------------------------------


def segment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The customer segments per calendar month."""
    return behaviour.segment_trend(star_from_folder(spark, folder).warehouse())


def basket_size_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Mean units per customer and day, per department and channel."""
    return behaviour.basket_size_by_channel(star_from_folder(spark, folder).warehouse())


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first month buy again in later months."""
    return behaviour.cohort_retention(star_from_folder(spark, folder).warehouse())


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each article, the 20 articles most often in one basket with it."""
    return behaviour.bought_together(star_from_folder(spark, folder).warehouse())


def customer_history_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer dimension with all its versions over time, and read it back."""
    customers = build_star(None, raw_customers(spark, folder), None).dim_customers
    path = new_run_folder(spark, "customer_history")
    customer_history(customers, raw_customers(spark, folder, "customer_updates")).write.parquet(path)
    return spark.read.parquet(path)


# --- checks ---------------------------------------------------------------------


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Null and repeated keys among cleaned catalogue and customer lines."""
    star = build_star(raw_articles(spark, folder), raw_customers(spark, folder), None)
    return checks.primary_key_check(star.clean_articles, star.clean_customers)


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sales whose customer or article is not a stored key."""
    star = star_from_folder(spark, folder)
    return checks.foreign_key_check(star.clean_sales, star.dim_articles, star.dim_customers)


def length_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Values that do not fit the warehouse column types."""
    star = star_from_folder(spark, folder)
    return checks.length_range_check(star.raw_articles, star.clean_customers, star.typed_sales)


def transaction_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write every raw sales line that does not reach the fact to quarantine, with its first reason."""
    star = star_from_folder(spark, folder)
    rejects = checks.transaction_rejects(star.typed_sales, star.dim_articles, star.dim_customers)
    return _written(spark, quarantine_sales=rejects)


def source_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column: rows, missing values and unparseable values."""
    parts = [
        checks.profile_table(read_table(spark, folder, name), name)
        for name in ("articles", "customers", "transactions_train")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each stage of the warehouse build, per source."""
    star = star_from_folder(spark, folder)
    return checks.load_stage_counts(
        star.clean_articles, star.clean_customers, star.typed_sales, star.dim_articles, star.dim_customers
    )


def transactions_head_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The first 50,000 raw sales lines in source order, uncleaned."""
    raw = raw_transactions(spark, folder)
    return warehouse.head_sample(raw).select(
        "line_no", "t_dat", "customer_id", "article_id", "price", "sales_channel_rcd"
    )


# --- approximate reports --------------------------------------------------------


def monthly_unique_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per month (HyperLogLog sketches)."""
    return approx.monthly_unique_customers(star_from_folder(spark, folder).warehouse())


def segment_unique_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per age band and club status."""
    return approx.segment_unique_customers(star_from_folder(spark, folder).warehouse())


def top_articles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated 20 best-selling articles from sketches of frequent articles."""
    return approx.top_articles(star_from_folder(spark, folder).warehouse())


# --- deliveries -----------------------------------------------------------------


def _deliveries(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        raw_articles(spark, folder, "article_updates"),
        raw_customers(spark, folder, "customer_updates"),
        raw_transactions(spark, folder, "transaction_batches"),
    )


def _appended(spark: SparkSession, table: str, dimension: DataFrame, delivered: DataFrame, add, columns) -> DataFrame:
    """Store a dimension, append the delivered rows with new keys to the stored table, and read it."""
    path = f"{new_run_folder(spark, table)}/{table}"
    stored = dimension.select(*columns, F.lit(None).cast("long").alias("batch_id"))
    stored.write.parquet(path)
    table = spark.read.schema(stored.schema).parquet(path)
    add(table, delivered).select(*columns, "batch_id").write.mode("append").parquet(path)
    return spark.read.schema(stored.schema).parquet(path)


def append_new_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The stored article dimension with delivered articles of new keys appended to it."""
    known = build_star(raw_articles(spark, folder), None, None).dim_articles
    updates = raw_articles(spark, folder, "article_updates")
    return _appended(spark, "dim_articles", known, updates, deliveries.added_articles, ARTICLE_COLUMNS)


def append_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The stored customer dimension with delivered customers of new keys appended to it."""
    known = build_star(None, raw_customers(spark, folder), None).dim_customers
    updates = raw_customers(spark, folder, "customer_updates")
    return _appended(spark, "dim_customers", known, updates, deliveries.added_customers, CUSTOMER_CLEAN_COLUMNS)


def prepend_new_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered sales in front of the history, newest delivery first."""
    sales = raw_transactions(spark, folder, "transaction_batches")
    keep = lambda rows: _written(spark, numbered_sales=rows)
    return deliveries.prepend_transactions(raw_transactions(spark, folder), sales, keep=keep)


def orphan_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """History sales with unknown keys that delivered dimension rows resolve."""
    star = star_from_folder(spark, folder)
    arts, custs, _ = _deliveries(spark, folder)
    fk = checks.foreign_key_check(star.clean_sales, star.dim_articles, star.dim_customers)
    return deliveries.orphan_resolution(
        fk,
        deliveries.added_articles(star.dim_articles, arts),
        deliveries.added_customers(star.dim_customers, custs),
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: on-time, late, future-dated and undated sales."""
    return deliveries.late_arrival_profile(raw_transactions(spark, folder, "transaction_batches"))


# --- whole jobs over a stored warehouse -----------------------------------------


def _built(spark: SparkSession, folder: str, star=None) -> warehouse.BuildResult:
    root = new_run_folder(spark, "warehouse")
    return warehouse.build_warehouse(spark, star or star_from_folder(spark, folder), root)


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Full run: build and publish the star, write the six reports; stage counts."""
    built = _built(spark, folder)
    warehouse.write_reports(built.store)
    return built.stage_counts


def warehouse_build_sample(spark: SparkSession, folder: str) -> DataFrame:
    """As warehouse_build over the first 50,000 sales lines; stage counts."""
    star = build_star(
        raw_articles(spark, folder),
        raw_customers(spark, folder),
        warehouse.head_sample(raw_transactions(spark, folder)),
    )
    built = _built(spark, folder, star)
    warehouse.write_reports(built.store)
    return built.stage_counts


def new_data_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries merged into the sources, whole warehouse rebuilt; stage counts."""
    arts, custs, sales = _deliveries(spark, folder)
    star = build_star(
        deliveries.in_arrival_order(raw_articles(spark, folder), arts),
        deliveries.in_arrival_order(raw_customers(spark, folder), custs),
        deliveries.in_front_of_history(raw_transactions(spark, folder), sales),
    )
    built = _built(spark, folder, star)
    warehouse.write_reports(built.store)
    return built.stage_counts


def reports_export(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse and write the six report files; rows per report."""
    built = _built(spark, folder)
    return warehouse.write_reports(built.store)


def _incremental(spark: SparkSession, folder: str) -> warehouse.WarehouseStore:
    built = _built(spark, folder)
    warehouse.apply_pending(built.store, *_deliveries(spark, folder))
    return built.store


def warehouse_scheduled_run(
    spark: SparkSession, folder: str, location: str | None = None, report_location: str | None = None
) -> DataFrame:
    """Bring the warehouse kept at `location` and its reports up to date; rows before and after.

    Without a location the run is a first one, in a new folder of the workspace.
    """
    location = location or new_run_folder(spark, "warehouse")
    store = warehouse.WarehouseStore(spark, location)
    return warehouse.scheduled_run(
        store, star_from_folder(spark, folder), _deliveries(spark, folder), report_location or f"{location}/reports"
    )


def quarantine_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined sales loaded once deliveries have brought the customer or article they lacked."""
    return warehouse.retry_quarantine(_incremental(spark, folder))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per build or delivery and source table: lines set aside, by reason."""
    return warehouse.quarantine_summary(_incremental(spark, folder))


def incremental_fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries applied once, in arrival order, to the stored warehouse; appended sales."""
    return warehouse.appended_sales(_incremental(spark, folder))


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: copies, rows per file, sales loaded and rejected."""
    store = _incremental(spark, folder)
    loaded = warehouse.appended_sales(store).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("sales_loaded")
    )
    arts, custs, sales = _deliveries(spark, folder)
    return deliveries.delivery_audit(arts, custs, sales, loaded)


# --- streaming ------------------------------------------------------------------


def _streamed(spark: SparkSession, folder: str, report: str | None = None):
    """Build the warehouse, then stream every delivery into it.

    With `report`, that report's partials are folded after every micro-batch and
    the finished report is returned; otherwise the store is returned.
    """
    from loomstar.streaming.ingest import StreamPaths, ingest_deliveries
    from loomstar.streaming.reports import FoldedPartials, finished

    built = _built(spark, folder)
    paths = StreamPaths(f"{built.store.root}/stream")
    if report is None:
        ingest_deliveries(spark, folder, built.store, paths)
        return built.store
    partial, finish = reports.PARTS[report]
    partials = FoldedPartials(spark, f"{paths.root}/partials/{report}", partial)
    partials.fold(built.store)
    ingest_deliveries(spark, folder, built.store, paths, after_apply=lambda: partials.fold(built.store))
    partials.fold(built.store)
    return finished(partials, built.store, finish)


def transaction_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries streamed into the built warehouse; the appended sales."""
    from loomstar.streaming.ingest import appended_rows

    return appended_rows(_streamed(spark, folder))


def stream_dimension_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys the delivery streams added to the article and customer dimensions."""
    from loomstar.streaming.ingest import StreamPaths, added_keys, ingest_dimensions

    star = build_star(raw_articles(spark, folder), raw_customers(spark, folder), None)
    store = warehouse.build_dimensions(spark, star, new_run_folder(spark, "dimensions"))
    ingest_dimensions(spark, folder, store, StreamPaths(f"{store.root}/stream"))
    return added_keys(store)


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per sale day, kept current as deliveries stream in."""
    return _streamed(spark, folder, "daily_revenue")


def stream_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly trend report kept current as deliveries stream in."""
    return _streamed(spark, folder, "monthly_trend")


def stream_channel_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """The channel report kept current as deliveries stream in."""
    return _streamed(spark, folder, "channel_by_department")


def stream_customer_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    """The loyalty report kept current as deliveries stream in."""
    return _streamed(spark, folder, "customer_loyalty")


def stream_category_price_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The category price report kept current as deliveries stream in."""
    return _streamed(spark, folder, "category_price_by_year")


def stream_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The segments report kept current as deliveries stream in."""
    return _streamed(spark, folder, "customer_segments")


def stream_top_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The top articles report kept current as deliveries stream in."""
    return _streamed(spark, folder, "top_articles")


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold and revenue per sale day with sales."""
    return reports.daily_revenue(star_from_folder(spark, folder).warehouse())
