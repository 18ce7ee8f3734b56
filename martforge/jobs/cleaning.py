"""Cleaning jobs: each takes a session and the folder of raw tables and returns a frame.

Jobs that the cleaning stage runs for real (``clean_*``) also write their tables to the
operational namespace and run the audits that belong to them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.dates import parse_datetime_text
from martforge.functions.ids import strip_quotes, strip_quotes_expr
from martforge.functions.labels import PAYMENT_CODES, STATUS_CODES, encode_expr
from martforge.jobs.common import (cleaned, count_rows, expose_raw, operational_store, raw,
                                   retire_raw, run_checks)
from martforge.operators.audits import (duplicate_keys, excess_rows, multi_valued,
                                        outside_domain)
from martforge.operators.grouping import dedupe, delete_first_n as drop_first_rows
from martforge.operators.membership import append_rows, delete_orphans, matching, orphans
from martforge.operators.rows import distinct_values, drop_missing
from martforge.plans import cleaning as plan
from martforge.plans.cleaning import CLEAN_TABLE_ORDER, GEO_ZIP
from martforge.plans.warehouse import write_tables
from martforge.sources.schemas import RAW_SCHEMAS
from martforge.sources.tables import drop_columns, read_table

# Row counts of the legacy positional clean-up of reviews: the lowest review IDs, then the
# lowest order IDs.
FIRST_CUT_REVIEWS = 90
SECOND_CUT_REVIEWS = 1330

# The steps of the cleaning stage: the tables that are written together, the audits of their raw
# rows before that and the audits of the written tables after it.
CLEANING_STEPS = (
    (("order_status_types", "orders", "payment_types", "payments"),
     ("repeated_order_ids", "repeated_order_customers"), ("status_out_of_range", "payment_type_out_of_range")),
    (("items", "products"), ("multi_product_orders",), ("repeated_order_products", "unknown_item_products")),
    (("reviews", "customers", "sellers", "geolocation", "translation"),
     ("repeated_customer_ids",), ("null_review_ids",)),
)


def validate_raw_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per expected column of each raw table: present with its declared type, and NULLs.

    Every table is scanned once; extra columns are ignored here and pass through the
    readers unchanged.
    """
    parts = []
    for name, schema in RAW_SCHEMAS.items():
        df = read_table(spark, source_dir, name)
        actual = {f.name: f.dataType for f in df.schema.fields}
        aggs = [F.count(F.lit(1)).alias("__rows")]
        entries = []
        for i, field in enumerate(schema.fields):
            present = actual.get(field.name) == field.dataType
            if present:
                aggs.append(F.count_if(F.col(field.name).isNull()).alias(f"__n{i}"))
            entries.append(F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("expected_type"),
                F.lit(present).alias("present"),
                (F.col(f"__n{i}") if present else F.lit(None)).cast("bigint").alias("null_count")))
        summary = df.agg(*aggs)
        parts.append(summary.select(
            F.lit(name).alias("table_name"), F.col("__rows").alias("row_count"),
            F.inline(F.array(*entries))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "expected_type", "present", "row_count",
                      "null_count")


def strip_id_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order ID (four tables) and item product ID, before and after stripping quotes."""
    specs = [("shop_orders", "order_id"), ("shop_order_items", "order_id"),
             ("shop_order_items", "product_id"), ("shop_payments", "order_id"),
             ("shop_reviews", "order_id")]
    parts = [read_table(spark, source_dir, table, [column]).select(
        F.lit(table).alias("source"), F.lit(column).alias("column_name"),
        F.col(column).alias("original"), strip_quotes_expr(column).alias("stripped"))
        for table, column in specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _label_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = []
    for source, table, mapping in (("order_status", "shop_orders", STATUS_CODES),
                                   ("payment_type", "shop_payments", PAYMENT_CODES)):
        labels = (read_table(spark, source_dir, table, [source])
                  .groupBy(source).agg(F.count(F.lit(1)).alias("rows")))
        parts.append(labels.select(F.lit(source).alias("source"), F.col(source).alias("label"),
                                   encode_expr(source, mapping).alias("code"), "rows"))
    return parts[0].unionByName(parts[1])


def encode_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw status and payment-type label with its code and row count."""
    return _label_counts(spark, source_dir).select("source", "label", "code", "rows")


def audit_unknown_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw labels, NULL included, that the encoder leaves without a code."""
    return (_label_counts(spark, source_dir).where(F.col("code").isNull())
            .select("source", "label", "rows"))


def quarantine_rejected_rows(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Orders and reviews that cleaning deletes for their content, with each reason. The rows are also written
    with all their columns to ``rejected_rows``, so that they can be corrected at the source."""
    rejected = plan.rejected_rows(raw(spark, source_dir, "shop_orders"), raw(spark, source_dir, "shop_reviews"))
    written = operational_store(spark, store_root).write(rejected, "rejected_rows")
    return written.select("table_name", "review_id", strip_quotes_expr("order_id").alias("order_id"), "reason")


def delete_inconsistent_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders without delivered orders lacking a delivery date or shipped orders
    lacking a carrier date."""
    return plan.delete_inconsistent_orders(raw(spark, source_dir, "shop_orders"))


def purge_bad_creation_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw reviews whose creation-date text passes every junk test."""
    return plan.purge_bad_creation_dates(raw(spark, source_dir, "shop_reviews"))


def purge_bad_answer_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw reviews whose answer-time text passes every junk test."""
    return plan.purge_bad_answer_timestamps(raw(spark, source_dir, "shop_reviews"))


def drop_missing_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw reviews with both a review ID and an order ID that are not blank."""
    return drop_missing(raw(spark, source_dir, "shop_reviews"), ["review_id", "order_id"])


def dedupe_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """One raw review per review ID (NULL IDs one group)."""
    return dedupe(raw(spark, source_dir, "shop_reviews"), ["review_id"])


def dedupe_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """One raw geolocation row per zip prefix."""
    return dedupe(raw(spark, source_dir, "shop_geolocation"), [GEO_ZIP])


def delete_first_n(spark: SparkSession, source_dir: str, first_cut: int = FIRST_CUT_REVIEWS,
                   second_cut: int = SECOND_CUT_REVIEWS) -> DataFrame:
    """The legacy positional clean-up of reviews, kept for comparison with older loads:
    from one review per ID, delete the lowest review IDs, then the lowest order IDs
    (NULLs sort first). It was meant to remove NULL IDs but also removes real reviews; the
    cleaning stage uses the blank-key filter instead."""
    reviews = dedupe(strip_quotes(raw(spark, source_dir, "shop_reviews"), ["order_id"]),
                     ["review_id"])
    after_first = drop_first_rows(reviews, [F.col("review_id").asc_nulls_first()], first_cut,
                                  "review_id")
    return drop_first_rows(after_first, [F.col("order_id").asc_nulls_first()], second_cut,
                           "review_id")


def clean_orders(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Clean the orders, audit them, and write the orders and status lookup tables."""
    orders_raw = raw(spark, source_dir, "shop_orders")
    stripped = strip_quotes(orders_raw, ["order_id"])
    orders = plan.clean_orders(orders_raw)
    run_checks({
        "repeated_order_ids": duplicate_keys(stripped, "order_id"),
        "repeated_order_customers": duplicate_keys(stripped, "customer_id"),
        "status_out_of_range": outside_domain(orders, "order_status_id", range(1, 10)),
    })
    written = write_tables(operational_store(spark, store_root),
                           {"order_status_types": plan.status_lookup(spark), "orders": orders},
                           ("order_status_types", "orders"), build_id=uuid.uuid4().hex,
                           input_fingerprint="")
    return written["orders"]


def clean_order_items(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Collapse item rows, audit them and write the collapsed items table.

    Once the collapsed table is committed, the raw item rows leave the operational
    namespace: later steps can only see the collapsed table.
    """
    items_raw = raw(spark, source_dir, "shop_order_items")
    stripped = strip_quotes(items_raw, ["order_id", "product_id"])
    run_checks({"multi_product_orders": multi_valued(stripped, "order_id", "product_id")})
    store = operational_store(spark, store_root)
    items = store.write(plan.clean_order_items(items_raw), "items")
    retire_raw(store, "shop_order_items")
    run_checks({
        "repeated_order_products": excess_rows(items, ["order_id", "product_id"]),
        "unknown_item_products": orphans(items, raw(spark, source_dir, "shop_products"),
                                         "product_id", "product_id"),
    })
    return items


def clean_reviews(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Clean the reviews against the cleaned orders, write them and check for NULL IDs."""
    orders = plan.clean_orders(raw(spark, source_dir, "shop_orders"))
    reviews = plan.clean_reviews(raw(spark, source_dir, "shop_reviews"), orders)
    written = operational_store(spark, store_root).write(reviews, "reviews")
    top = written.select("review_id").orderBy(F.col("review_id").asc_nulls_first()).limit(1)
    run_checks({"null_review_id_at_top": top.where(F.col("review_id").isNull())})
    return written


def clean_payments(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Encode payment types, audit the codes and write payments and the type lookup."""
    payments = plan.clean_payments(raw(spark, source_dir, "shop_payments"))
    run_checks({"payment_type_out_of_range": outside_domain(payments, "payment_type_id", range(1, 6))})
    written = write_tables(operational_store(spark, store_root),
                           {"payment_types": plan.payment_type_lookup(spark), "payments": payments},
                           ("payment_types", "payments"), build_id=uuid.uuid4().hex,
                           input_fingerprint="")
    return written["payments"]


def clean_places(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Backfill, repair and deduplicate geolocation; write it with the customers and
    sellers (without their city and state)."""
    geo = raw(spark, source_dir, "shop_geolocation")
    customers = raw(spark, source_dir, "shop_customers")
    sellers = raw(spark, source_dir, "shop_sellers")
    run_checks({"repeated_customer_ids": duplicate_keys(customers, "customer_id")})
    written = write_tables(operational_store(spark, store_root), {
        "geolocation": plan.clean_places(geo, customers, sellers),
        "customers": drop_columns(customers, ["customer_city", "customer_state"]),
        "sellers": drop_columns(sellers, ["seller_city", "seller_state"]),
    }, ("geolocation", "customers", "sellers"), build_id=uuid.uuid4().hex, input_fingerprint="")
    return written["geolocation"]


def clean_all_tables(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Run the whole cleaning stage, write the eleven operational tables and count them."""
    written = write_clean_tables(spark, source_dir, store_root)
    return count_rows(written)


def write_clean_tables(spark: SparkSession, source_dir: str,
                       store_root: str | None = None) -> dict[str, DataFrame]:
    """Clean every raw table step by step, with each step's audits before and after its writes.

    The raw tables can be read by name in the operational namespace, the raw items only until
    the collapsed items are committed. The audits of cleaned tables read the written tables
    back instead of re-deriving them, so the cleaning work is done once.
    """
    from martforge.jobs.audits import audit_frames
    clean, store, build_id = cleaned(spark, source_dir), operational_store(spark, store_root), uuid.uuid4().hex
    expose_raw(store, source_dir, RAW_SCHEMAS)
    written: dict[str, DataFrame] = {}
    for tables, before, after in CLEANING_STEPS:
        audits = audit_frames(spark, source_dir, clean, written)
        run_checks({name: audits[name] for name in before})
        written |= write_tables(store, clean, tables, build_id=build_id, input_fingerprint="")
        if "items" in tables:
            retire_raw(store, "shop_order_items")
        audits = audit_frames(spark, source_dir, clean, written)
        run_checks({name: audits[name] for name in after})
    return {name: written[name] for name in CLEAN_TABLE_ORDER}


def cities_at_customer_zips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct geolocation cities at zips where some customer lives."""
    geo = raw(spark, source_dir, "shop_geolocation")
    customers = raw(spark, source_dir, "shop_customers")
    return (matching(geo, customers, GEO_ZIP, "customer_zip_code_prefix")
            .select("geolocation_city").distinct())


def delete_orphan_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews without those whose (stripped) order ID is NOT IN the stripped order IDs."""
    reviews = strip_quotes(raw(spark, source_dir, "shop_reviews"), ["order_id"])
    orders = strip_quotes(raw(spark, source_dir, "shop_orders"), ["order_id"])
    return delete_orphans(reviews, orders, "order_id", "order_id")


def backfill_locations(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Customer, then seller, locations whose zip geolocation lacks, as appended rows.

    The appended geolocation table is written to the operational namespace.
    """
    geo = raw(spark, source_dir, "shop_geolocation")
    cust, sell = plan.location_backfill(geo, raw(spark, source_dir, "shop_customers"),
                                        raw(spark, source_dir, "shop_sellers"))
    operational_store(spark, store_root).write(append_rows(append_rows(geo, cust), sell),
                                               "geolocation_backfilled")
    return (cust.select(F.lit("customers").alias("source"), "*")
            .unionByName(sell.select(F.lit("sellers").alias("source"), "*")))


def backfill_zip_keys(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Zip-only rows for each seller, then each distinct customer zip, unknown to the raw
    geolocation; the appended table is written to the operational namespace."""
    geo = raw(spark, source_dir, "shop_geolocation")
    sell, cust = plan.zip_key_backfill(geo, raw(spark, source_dir, "shop_customers"),
                                       raw(spark, source_dir, "shop_sellers"))
    operational_store(spark, store_root).write(append_rows(append_rows(geo, sell), cust),
                                               "geolocation_zip_backfilled")
    return (sell.select(F.lit("sellers").alias("source"), GEO_ZIP)
            .unionByName(cust.select(F.lit("customers").alias("source"), GEO_ZIP)))


def backfill_categories(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """One translation row per product whose category the translation table lacks; the
    appended translation table is written to the operational namespace."""
    translation = raw(spark, source_dir, "shop_category_translation")
    rows = plan.category_backfill(raw(spark, source_dir, "shop_products"), translation)
    rows = rows.select("product_category_name",
                       F.lit(None).cast("string").alias("product_category_name_english"))
    operational_store(spark, store_root).write(append_rows(translation, rows), "translation")
    return rows


def repair_city_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw geolocation with unknown customer city spellings written over its cities;
    fails when a zip has two candidate spellings."""
    return plan.repair_city_names(raw(spark, source_dir, "shop_geolocation"),
                                  raw(spark, source_dir, "shop_customers"), on_conflict="error")


def repair_city_names_min(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``repair_city_names`` but a zip with several candidates takes the smallest."""
    return plan.repair_city_names(raw(spark, source_dir, "shop_geolocation"),
                                  raw(spark, source_dir, "shop_customers"), on_conflict="min")


def distinct_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (zip, city, state) of customers and of sellers, taken separately."""
    cust = distinct_values(raw(spark, source_dir, "shop_customers"),
                           ["customer_zip_code_prefix", "customer_city", "customer_state"])
    sell = distinct_values(raw(spark, source_dir, "shop_sellers"),
                           ["seller_zip_code_prefix", "seller_city", "seller_state"])
    names = ["zip_code_prefix", "city", "state"]
    return (cust.toDF(*names).select(F.lit("customers").alias("source"), *names)
            .unionByName(sell.toDF(*names).select(F.lit("sellers").alias("source"), *names)))


def parse_review_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both review date texts parsed strictly to timestamps (NULL when not valid)."""
    reviews = read_table(spark, source_dir, "shop_reviews",
                         ["review_id", "order_id", "review_creation_date", "review_answer_timestamp"])
    return reviews.select("review_id", "order_id",
                          parse_datetime_text("review_creation_date").alias("review_creation_ts"),
                          parse_datetime_text("review_answer_timestamp").alias("review_answer_ts"))


def lookup_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-status and payment-type lookups, each row with the number of cleaned
    rows that carry its code (codes without a lookup row are not listed)."""
    clean = cleaned(spark, source_dir)
    parts = []
    for lookup, label, table, code in (("order_status_types", "status_type", "orders", "order_status_id"),
                                       ("payment_types", "payment_type", "payments", "payment_type_id")):
        used = clean[table].groupBy(F.col(code).alias("__code")).agg(F.count(F.lit(1)).alias("rows"))
        rows = (F.broadcast(clean[lookup]).join(used, F.col("id") == F.col("__code"), "left")
                .select(F.lit(lookup).alias("lookup"), "id", F.col(label).alias("label"),
                        F.coalesce(F.col("rows"), F.lit(0)).alias("rows")))
        parts.append(rows)
    return parts[0].unionByName(parts[1])
