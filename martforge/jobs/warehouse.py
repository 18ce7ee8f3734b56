"""Warehouse jobs: dimensions, the sales fact, full builds and checks on the fact."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.dates import calendar_columns
from martforge.jobs.common import SCHEMA_DB, cleaned, count_rows, raw, raw_all, warehouse_store
from martforge.plans import warehouse as wh
from martforge.plans.cleaning import CleanTables, clean_all
from martforge.sources.schemas import RAW_TABLES
from martforge.sources.store import TableStore
from martforge.sources.tables import read_table, table_path


def calendar_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar attributes of every distinct purchase date of the raw orders."""
    days = (read_table(spark, source_dir, "shop_orders", ["order_purchase_timestamp"])
            .select(F.to_date("order_purchase_timestamp").alias("date_full"))
            .where(F.col("date_full").isNotNull()).distinct())
    attrs = calendar_columns("date_full")
    return days.select("date_full", *[v.alias(k) for k, v in attrs.items()])


def _frame(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return wh.warehouse_frame(spark, cleaned(spark, source_dir), name)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension over the whole years of the raw orders' purchase dates
    (for the delivered extract, 2016-01-01 to 2018-12-31)."""
    orders = read_table(spark, source_dir, "shop_orders", ["order_purchase_timestamp"])
    return wh.calendar_for(orders, "order_purchase_timestamp")


def _written(spark: SparkSession, source_dir: str, name: str, store_root: str | None) -> DataFrame:
    """Build one warehouse table, write it to the warehouse namespace and read it back."""
    return warehouse_store(spark, store_root).write(_frame(spark, source_dir, name), name)


def dim_products(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """The product dimension, written to the warehouse namespace."""
    return _written(spark, source_dir, "dim_products", store_root)


def dim_customers(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """The customer dimension (city and state from cleaned geolocation), written."""
    return _written(spark, source_dir, "dim_customers", store_root)


def dim_sellers(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """The seller dimension (city and state from cleaned geolocation), written."""
    return _written(spark, source_dir, "dim_sellers", store_root)


def dim_orders(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """The order dimension: order x payment x review with lookup labels, written."""
    return _written(spark, source_dir, "dim_orders", store_root)


def fact_sales(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """The sales fact: order x payment x item row x review, written."""
    return _written(spark, source_dir, "fact_sales", store_root)


def input_fingerprint(spark: SparkSession, source_dir: str, *params: object) -> str:
    """Digest of the raw input files (name, size and time of change) and the build parameters."""
    files = (spark.read.format("binaryFile").load([table_path(source_dir, t) for t in RAW_TABLES])
             .select("path", "length", "modificationTime"))  # without their content, files are only listed
    found = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return wh.fingerprint(str(tuple(found)), params)


def build_warehouse(spark: SparkSession, source_dir: str, store_root: str | None = None,
                    build_id: str | None = None, resume: bool = False, on_written=None,
                    start=wh.CALENDAR_START, end=wh.CALENDAR_END) -> tuple[str, dict[str, DataFrame]]:
    """Clean the raw tables, write them, then build and write the six warehouse tables.

    Both stages write under one build ID. With ``resume=True`` every table the build
    already committed (for the same inputs) is read back instead of rewritten, so a
    restarted build only does the remaining work. The warehouse reads the cleaned tables
    back from storage, which cuts the lineage between the two stages. Returns the build
    ID and the written warehouse tables.
    """
    from martforge.jobs.audits import audit_frames
    from martforge.jobs.common import operational_store, run_checks
    from martforge.plans.cleaning import CLEAN_TABLE_ORDER

    build_id = build_id or uuid.uuid4().hex
    fp = input_fingerprint(spark, source_dir, str(start), str(end))
    clean = cleaned(spark, source_dir)
    clean_written = wh.write_tables(operational_store(spark, store_root), clean, CLEAN_TABLE_ORDER,
                                    build_id, fp, resume=resume, on_written=on_written)
    if not resume:
        run_checks(audit_frames(spark, source_dir, clean, clean_written))
    frames = wh.warehouse_frames(spark, clean_written, start, end)
    written = wh.write_tables(warehouse_store(spark, store_root), frames, wh.WAREHOUSE_TABLES,
                              build_id, fp, resume=resume, on_written=on_written)
    return build_id, written


def build_star_schema(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Build the star schema from the raw tables and report each table's row count."""
    _, written = build_warehouse(spark, source_dir, store_root)
    return count_rows(written)


def rebuild_after_stop(spark: SparkSession, source_dir: str, store_root: str | None = None,
                       stop_after: int = 3) -> DataFrame:
    """Stop a build while it writes warehouse table ``stop_after + 1``, restart it, and
    report the row counts.

    The stop happens after that table's files are written but before it is committed, so
    the restart must ignore the partial table, keep every committed one (the cleaned
    tables and the first warehouse tables) and write the rest exactly once.
    """
    seen: list[str] = []

    def stop_midway(name: str) -> None:
        if name in wh.WAREHOUSE_TABLES:
            seen.append(name)
            if len(seen) > stop_after:
                raise wh.BuildStopped(f"stopped while writing {name}")

    build_id = uuid.uuid4().hex
    try:
        build_warehouse(spark, source_dir, store_root, build_id=build_id, on_written=stop_midway)
    except wh.BuildStopped:
        pass
    _, written = build_warehouse(spark, source_dir, store_root, build_id=build_id, resume=True)
    return count_rows(written)


def write_partitioned_fact(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Write the sales fact partitioned by purchase month and count rows per partition.

    The writer sorts each task's rows by month, so no extra shuffle is needed; reading
    the table back with a month filter prunes to that partition's folder.
    """
    fact = _frame(spark, source_dir, "fact_sales").withColumn(
        "purchase_month", F.date_format("purchase_timestamp_key", "yyyy-MM"))
    # one month's rows meet in few tasks, so each month gets few files; large months are split
    fact = fact.hint("rebalance", "purchase_month")
    written = warehouse_store(spark, store_root).write(fact, "fact_sales_by_month",
                                                       partition_by=("purchase_month",))
    return written.groupBy("purchase_month").agg(F.count(F.lit(1)).alias("rows"))


def empty_warehouse_schema(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Write the five derived tables empty, as declared schemas, and list their columns.

    They have a namespace of their own, so they never cover the filled tables of a build.
    """
    clean = clean_all(spark, raw_all(spark, source_dir), materialize=False)
    empty = wh.empty_warehouse({name: wh.warehouse_frame(spark, clean, name)
                                for name in wh.WAREHOUSE_TABLES})
    store = TableStore(spark, SCHEMA_DB, store_root)
    parts = []
    for name, df in empty.items():
        back = store.write(df, name)
        cols = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                         F.lit(f.dataType.simpleString()).alias("spark_type"))
                for i, f in enumerate(back.schema.fields)]
        parts.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.inline(F.array(*cols)), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("position").cast("int"), "column_name", "spark_type",
                      "row_count")


def fact_calendar_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact rows with the calendar attributes of their purchase date.

    The calendar has one row per day of a fixed range, so it is broadcast.
    """
    cal = wh.dim_date(spark).select("date_key", "date_full", "year", "quarter", "month", "day_name")
    fact = _frame(spark, source_dir, "fact_sales").select("order_key", "product_key", "sales_amount",
                                       F.to_date("purchase_timestamp_key").alias("__d"))
    return (fact.join(F.broadcast(cal), F.col("__d") == F.col("date_full"), "inner")
            .select("order_key", "product_key", "sales_amount", "date_key", "year", "quarter",
                    "month", "day_name"))


def fact_dates_outside_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact time column: NULL times, times outside the calendar, earliest and latest."""
    bounds = wh.dim_date(spark).agg(F.struct(F.min("date_full").alias("lo"),
                                             F.max("date_full").alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    aggs = []
    for c in wh.FACT_TIME_COLUMNS:
        d = F.to_date(F.col(c))
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
                 F.count_if((d < lo) | (d > hi)).alias(f"{c}__out"),
                 F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    summary = _frame(spark, source_dir, "fact_sales").agg(*aggs)
    entries = [F.struct(F.lit(c).alias("time_column"), F.col(f"{c}__null").alias("null_rows"),
                        F.col(f"{c}__out").alias("outside_rows"),
                        F.col(f"{c}__min").alias("earliest"), F.col(f"{c}__max").alias("latest"))
               for c in wh.FACT_TIME_COLUMNS]
    return summary.select(F.inline(F.array(*entries)))


def _order_side_counts(clean: CleanTables) -> DataFrame:
    """Per order ID: rows in orders, payments, matched item rows and reviews."""
    def per_order(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col("order_id").alias("order_id")).agg(F.count(F.lit(1)).alias(name))

    items = wh.item_matches(clean["items"], clean["sellers"], clean["products"])
    return (per_order(clean["orders"], "order_rows")
            .join(per_order(clean["payments"], "payment_rows"), "order_id", "left")
            .join(per_order(items, "item_rows"), "order_id", "left")
            .join(per_order(clean["reviews"], "review_rows"), "order_id", "left")
            .where(F.col("order_id").isNotNull()))


def fact_dropped_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned orders missing from the fact, with which of their matches is missing."""
    clean = cleaned(spark, source_dir)
    matches = F.col("payment_rows") * F.col("item_rows") * F.col("review_rows")
    return _order_side_counts(clean).where(matches.isNull()).select("order_id",
                          F.col("payment_rows").isNotNull().alias("has_payment"),
                          F.col("item_rows").isNotNull().alias("has_item"),
                          F.col("review_rows").isNotNull().alias("has_review"))


def fact_grain_inflation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order with more than one fact row: how each joined table multiplies it."""
    clean = cleaned(spark, source_dir)
    rows = F.col("order_rows") * F.col("payment_rows") * F.col("item_rows") * F.col("review_rows")
    return (_order_side_counts(clean).withColumn("fact_rows", rows).where("fact_rows > 1")
            .select("order_id", "order_rows", "payment_rows", "item_rows", "review_rows",
                    "fact_rows"))
