"""Adds extracts to a warehouse as they are delivered, without rebuilding it.

The first extract brings all nine tables and is built as a whole. A later one brings orders with all their
items, payments and reviews. Its rows are cleaned and joined among themselves and added to the written tables,
so the work follows the size of the extract and not that of the warehouse.

A review ID may come again in a later extract. Then the review that was seen first counts, even if cleaning
has deleted it, so no written row ever has to go.

The commit log is the record of what is loaded: each table's commit names its extract. A load that was stopped
goes on with the tables that are missing, and a finished one changes nothing when it is repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.ids import blank_expr
from martforge.jobs.common import operational_store, warehouse_store
from martforge.operators.membership import orphans
from martforge.plans import cleaning as plan
from martforge.plans import warehouse as wh
from martforge.sources.store import TableStore


def _review_ids(reviews: DataFrame) -> DataFrame:
    return reviews.where(~blank_expr("review_id")).select("review_id").distinct()


def _first_load(spark: SparkSession, raw: Mapping[str, DataFrame], extract: str, tables: TableStore, warehouse: TableStore) -> None:
    write = lambda store, frames, order: wh.write_tables(store, frames, order, extract, extract, resume=True)
    write(tables, {"review_ids": _review_ids(raw["shop_reviews"])}, ("review_ids",))
    clean = write(tables, plan.clean_all(spark, raw), plan.CLEAN_TABLE_ORDER)
    write(warehouse, wh.warehouse_frames(spark, clean), wh.WAREHOUSE_TABLES)


def _later_load(raw: Mapping[str, DataFrame], extract: str, tables: TableStore, warehouse: TableStore) -> None:
    done = {store: store.completed(extract) for store in (tables, warehouse)}

    def add(store: TableStore, name: str, rows: Callable[[], DataFrame]) -> DataFrame:
        if name in done[store]:
            return store.read(name, extract, added_only=True)
        return store.append(rows(), name, build_id=extract, fingerprint=extract)

    orders = add(tables, "orders", lambda: plan.clean_orders(raw["shop_orders"]))
    items = add(tables, "items", lambda: plan.clean_order_items(raw["shop_order_items"]))
    payments = add(tables, "payments", lambda: plan.clean_payments(raw["shop_payments"]))
    # the IDs follow the reviews, so that a stopped load doesn't take its own reviews for known ones
    new = lambda ids: orphans(ids, tables.read("review_ids"), "review_id", "review_id", null_aware=False)
    reviews = add(tables, "reviews", lambda: plan.clean_reviews(new(raw["shop_reviews"].where(~blank_expr("review_id"))), tables.read("orders")))
    add(tables, "review_ids", lambda: new(_review_ids(raw["shop_reviews"])))
    add(warehouse, "dim_orders", lambda: wh.dim_orders(orders, payments, reviews, tables.read("order_status_types"), tables.read("payment_types")))
    add(warehouse, "fact_sales", lambda: wh.fact_sales(orders, payments, items, tables.read("sellers"), tables.read("products"), reviews))


def load_extract(spark: SparkSession, raw: Mapping[str, DataFrame], extract: str, store_root: str) -> None:
    """Load the raw tables ``raw`` under the name ``extract`` into the warehouse at ``store_root``, which only this
    function may write to. All rows of an order must come in the same extract."""
    tables, warehouse = operational_store(spark, store_root), warehouse_store(spark, store_root)
    first = tables.commits("review_ids").orderBy("committed_at").select("build_id").first()
    if first is None or first.build_id == extract:
        _first_load(spark, raw, extract, tables, warehouse)
    else:
        _later_load(raw, extract, tables, warehouse)


def load_report(spark: SparkSession, extract: str, store_root: str) -> DataFrame:
    """Rows of the cleaned orders, items and payments before ``extract`` was loaded, those it added, and those
    there are now."""
    tables = operational_store(spark, store_root)
    parts = []
    for name in ("orders", "items", "payments"):
        then, now = tables.latest(name, extract), tables.latest(name)
        for column, folders in (("rows_before", then.earlier), ("rows_added", (then.path,)), ("rows_after", now.folders)):
            rows = spark.read.schema(now.schema).parquet(*folders) if folders else spark.createDataFrame([], now.schema)
            parts.append(rows.agg(F.count("*").alias("n")).select(F.lit(name).alias("table_name"), F.lit(column).alias("column"), "n"))
    total = lambda column: F.max(F.when(F.col("column") == column, F.col("n"))).alias(column)
    return reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(*map(total, ("rows_before", "rows_added", "rows_after")))
