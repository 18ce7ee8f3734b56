"""Audit jobs: the key and domain checks of the cleaning stage.

Audits return offending rows and never change data; a healthy run returns no rows for
all but the exploratory multi-product check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.ids import strip_quotes
from martforge.jobs.common import cleaned, count_rows, raw
from martforge.operators.audits import (duplicate_keys, duplicate_rows, excess_rows,
                                        multi_valued, outside_domain, sorted_keys)
from martforge.operators.membership import orphans
from martforge.plans.cleaning import CleanTables

STATUS_DOMAIN = range(1, 10)
PAYMENT_DOMAIN = range(1, 6)

AUDIT_ORDER = ("repeated_order_ids", "repeated_order_customers", "repeated_customer_ids",
               "status_out_of_range", "payment_type_out_of_range", "multi_product_orders",
               "repeated_order_products", "unknown_item_products", "null_review_ids")


def audit_frames(spark: SparkSession, source_dir: str, clean: CleanTables | None = None,
                 written: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The nine audits as frames of offending rows, by name.

    ``written`` may hold cleaned tables already read back from storage; otherwise the lazy
    cleaned frames are used.
    """
    clean = clean or cleaned(spark, source_dir)
    written = written or {}

    class _Tables:
        def __getitem__(self, name: str) -> DataFrame:
            return written[name] if name in written else clean[name]

    tables = _Tables()
    orders_in = strip_quotes(raw(spark, source_dir, "shop_orders"), ["order_id"])
    items_in = strip_quotes(raw(spark, source_dir, "shop_order_items"), ["order_id", "product_id"])
    return {
        "repeated_order_ids": duplicate_keys(orders_in, "order_id"),
        "repeated_order_customers": duplicate_keys(orders_in, "customer_id"),
        "repeated_customer_ids": duplicate_keys(raw(spark, source_dir, "shop_customers"), "customer_id"),
        "status_out_of_range": outside_domain(tables["orders"], "order_status_id", STATUS_DOMAIN),
        "payment_type_out_of_range": outside_domain(tables["payments"], "payment_type_id",
                                                    PAYMENT_DOMAIN),
        "multi_product_orders": multi_valued(items_in, "order_id", "product_id"),
        "repeated_order_products": excess_rows(tables["items"], ["order_id", "product_id"]),
        "unknown_item_products": orphans(tables["items"], tables["products"], "product_id",
                                         "product_id"),
        "null_review_ids": tables["reviews"].where(F.col("review_id").isNull()),
    }


def run_audits(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many offending rows each of the nine audits returns."""
    frames = audit_frames(spark, source_dir)
    return count_rows({k: frames[k] for k in AUDIT_ORDER}, "audit", "offending_rows")


def audit_code_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned orders and payments whose code is outside its range (NULL codes excluded)."""
    clean = cleaned(spark, source_dir)
    o = outside_domain(clean["orders"], "order_status_id", STATUS_DOMAIN).select(
        F.lit("orders").alias("source"), "order_id", F.col("order_status_id").alias("code"))
    p = outside_domain(clean["payments"], "payment_type_id", PAYMENT_DOMAIN).select(
        F.lit("payments").alias("source"), "order_id", F.col("payment_type_id").alias("code"))
    return o.unionByName(p)


def audit_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated order and customer IDs in orders and repeated customer IDs in customers."""
    orders = strip_quotes(raw(spark, source_dir, "shop_orders"), ["order_id"])
    customers = raw(spark, source_dir, "shop_customers")
    parts = [(orders, "order_id", "orders.order_id"), (orders, "customer_id", "orders.customer_id"),
             (customers, "customer_id", "customers.customer_id")]
    frames = [duplicate_keys(df.select(key), key).select(
        F.lit(label).alias("source"), F.col(key).alias("key_value"), "n")
        for df, key, label in parts]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def audit_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collapsed item rows after the first for each (order, product) pair."""
    return duplicate_rows(cleaned(spark, source_dir)["items"], ["order_id", "product_id"])


def audit_key_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned review IDs in ascending order, NULLs first, with their positions."""
    return sorted_keys(cleaned(spark, source_dir)["reviews"], "review_id")


def audit_orphan_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product IDs of collapsed item rows that are NOT IN the products table."""
    clean = cleaned(spark, source_dir)
    return orphans(clean["items"], clean["products"], "product_id", "product_id").select("product_id")


def multi_product_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose (stripped) item rows name more than one distinct product."""
    items = strip_quotes(raw(spark, source_dir, "shop_order_items"), ["order_id", "product_id"])
    return multi_valued(items, "order_id", "product_id", "distinct_products")
