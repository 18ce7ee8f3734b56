"""The warehouse stage: a calendar, four dimensions and a sales fact over clean tables.

Dimensions and the fact are linked by natural IDs. The grain follows the joins: an order
with two payments, three item rows and one review gives six fact rows, so summing a fact
measure over orders overcounts; ``order_key`` is not unique in ``dim_orders`` either.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.dates import calendar_columns, date_key_expr, date_series, parse_datetime_text
from martforge.sources.store import TableStore
from martforge.sources.tables import empty_like, rename

CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2018, 12, 31)

WAREHOUSE_TABLES = ("dim_date", "dim_products", "dim_customers", "dim_sellers", "dim_orders",
                    "fact_sales")

FACT_TIME_COLUMNS = ("purchase_timestamp_key", "approved_at_key", "delivered_carrier_date_key",
                     "delivered_customer_date_key", "estimated_delivery_date_key",
                     "shipping_limit_date_key", "review_creation_date_key",
                     "review_answer_timestamp_key")


def dim_date(spark: SparkSession, start: dt.date | str = CALENDAR_START,
             end: dt.date | str = CALENDAR_END) -> DataFrame:
    """One row per day with an integer ``yyyyMMdd`` key and calendar attributes."""
    days = date_series(spark, start, end, "date_full")
    attrs = calendar_columns("date_full")
    return days.select(
        date_key_expr("date_full").alias("date_key"), "date_full",
        *[attrs[c].alias(c) for c in ("year", "quarter", "month", "day", "day_of_week",
                                      "day_name", "month_name")])


def calendar_for(times: DataFrame, column: str) -> DataFrame:
    """The calendar covering the whole years in which ``column`` has values.

    The bounds come from one aggregate over the data; the days are then generated from
    that single row, so the calendar's size is bounded by the span of years, not by the
    number of rows.
    """
    bounds = times.agg(F.min(F.to_date(F.col(column))).alias("lo"),
                       F.max(F.to_date(F.col(column))).alias("hi")).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
        F.make_date(F.year("hi"), F.lit(12), F.lit(31)))).alias("date_full"))
    attrs = calendar_columns("date_full")
    return days.select(
        date_key_expr("date_full").alias("date_key"), "date_full",
        *[attrs[c].alias(c) for c in ("year", "quarter", "month", "day", "day_of_week",
                                      "day_name", "month_name")])


def dim_products(products: DataFrame) -> DataFrame:
    """Every product column; the category column is renamed (its values stay untranslated)."""
    return rename(products, {"product_category_name": "product_category_english_name"})


def dim_customers(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Customers with city and state taken from geolocation at their zip (inner join)."""
    geo = geolocation.select(F.col("geolocation_zip_code_prefix").alias("__zip"),
                             F.col("geolocation_city").alias("customer_city"),
                             F.col("geolocation_state").alias("customer_state"))
    return (customers.join(geo, F.col("customer_zip_code_prefix") == F.col("__zip"), "inner")
            .select("customer_id", "customer_unique_id", "customer_city", "customer_state"))


def dim_sellers(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Sellers with city and state taken from geolocation at their zip (inner join)."""
    geo = geolocation.select(F.col("geolocation_zip_code_prefix").alias("__zip"),
                             F.col("geolocation_city").alias("seller_city"),
                             F.col("geolocation_state").alias("seller_state"))
    return (sellers.join(geo, F.col("seller_zip_code_prefix") == F.col("__zip"), "inner")
            .select("seller_id", "seller_city", "seller_state"))


def dim_orders(orders: DataFrame, payments: DataFrame, reviews: DataFrame,
               statuses: DataFrame, payment_types: DataFrame) -> DataFrame:
    """One row per order x payment x review, with the status and payment-type labels.

    The lookups have a fixed handful of rows and are broadcast; they are joined before
    the order-ID shuffle so rows without a label never move. The three order-ID joins sit
    together so that they share one partitioning.
    """
    o = (orders.select("order_id", "order_status_id")
         .join(F.broadcast(statuses.select(F.col("id").alias("__sid"), "status_type")),
               F.col("order_status_id") == F.col("__sid"), "inner"))
    p = (payments.select(F.col("order_id").alias("__poid"), "payment_type_id",
                         "payment_sequential", "payment_installments")
         .join(F.broadcast(payment_types.select(F.col("id").alias("__ptid"), "payment_type")),
               F.col("payment_type_id") == F.col("__ptid"), "inner"))
    r = reviews.select(F.col("order_id").alias("__roid"), "review_id", "review_score",
                       "review_comment_title", "review_comment_message")
    joined = (o.join(p, F.col("order_id") == F.col("__poid"), "inner")
              .join(r, F.col("order_id") == F.col("__roid"), "inner"))
    return joined.select(
        F.col("order_id").alias("order_key"), F.col("review_id").alias("review_key"),
        "status_type", "payment_type", "payment_sequential", "payment_installments",
        "review_score", "review_comment_title", "review_comment_message")


def item_matches(items: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """Item rows joined to seller rows and product rows, as the fact's joins match them."""
    s = sellers.select(F.col("seller_id").alias("__sid"))
    p = products.select(F.col("product_id").alias("__pid"))
    return (items.join(s, F.col("seller_id") == F.col("__sid"), "inner")
            .join(p, F.col("product_id") == F.col("__pid"), "inner")
            .drop("__sid", "__pid"))


def fact_sales(orders: DataFrame, payments: DataFrame, items: DataFrame, sellers: DataFrame,
               products: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order x payment x (item row x seller row x product row) x review.

    Items meet sellers and products first (those joins shuffle on their own keys, or are
    broadcast when the run-time size allows); then orders, payments, matched items and
    reviews meet on order ID in one co-partitioned chain. Review texts become timestamps
    only when the whole text is ``yyyy-MM-dd HH:mm:ss`` naming a real date and time.
    """
    o = orders.select(
        F.col("order_id").alias("order_key"), F.col("customer_id").alias("customer_key"),
        F.col("order_purchase_timestamp").alias("purchase_timestamp_key"),
        F.col("order_approved_at").alias("approved_at_key"),
        F.col("order_delivered_carrier_date").alias("delivered_carrier_date_key"),
        F.col("order_delivered_customer_date").alias("delivered_customer_date_key"),
        F.col("order_estimated_delivery_date").alias("estimated_delivery_date_key"))
    p = payments.select(F.col("order_id").alias("__poid"),
                        F.col("payment_value").alias("sales_amount"))
    i = item_matches(items, sellers, products).select(
        F.col("order_id").alias("__ioid"), F.col("seller_id").alias("seller_key"),
        F.col("product_id").alias("product_key"),
        F.col("shipping_limit_date").alias("shipping_limit_date_key"),
        F.col("product_counter").alias("product_amount"),
        F.col("freight_value").alias("freight_amount"))
    r = reviews.select(F.col("order_id").alias("__roid"),
                       parse_datetime_text("review_creation_date").alias("review_creation_date_key"),
                       parse_datetime_text("review_answer_timestamp").alias("review_answer_timestamp_key"))
    joined = (o.join(p, F.col("order_key") == F.col("__poid"), "inner")
              .join(i, F.col("order_key") == F.col("__ioid"), "inner")
              .join(r, F.col("order_key") == F.col("__roid"), "inner"))
    return joined.select(
        "order_key", "customer_key", "seller_key", "product_key", *FACT_TIME_COLUMNS,
        F.col("product_amount").cast("bigint").alias("product_amount"),
        "sales_amount", "freight_amount")


def warehouse_frame(spark: SparkSession, clean, name: str,
                    start: dt.date | str = CALENDAR_START,
                    end: dt.date | str = CALENDAR_END) -> DataFrame:
    """One warehouse table over the cleaned tables (any mapping of name to frame)."""
    if name == "dim_date":
        return dim_date(spark, start, end)
    if name == "dim_products":
        return dim_products(clean["products"])
    if name == "dim_customers":
        return dim_customers(clean["customers"], clean["geolocation"])
    if name == "dim_sellers":
        return dim_sellers(clean["sellers"], clean["geolocation"])
    if name == "dim_orders":
        return dim_orders(clean["orders"], clean["payments"], clean["reviews"],
                          clean["order_status_types"], clean["payment_types"])
    if name == "fact_sales":
        return fact_sales(clean["orders"], clean["payments"], clean["items"],
                          clean["sellers"], clean["products"], clean["reviews"])
    raise KeyError(name)


def warehouse_frames(spark: SparkSession, clean, start: dt.date | str = CALENDAR_START,
                     end: dt.date | str = CALENDAR_END) -> dict[str, DataFrame]:
    """The six warehouse tables over the cleaned tables, lazily."""
    return {name: warehouse_frame(spark, clean, name, start, end) for name in WAREHOUSE_TABLES}


def empty_warehouse(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five derived tables with their schemas and no rows."""
    return {name: empty_like(df) for name, df in frames.items() if name != "dim_date"}


def fingerprint(*parts: object) -> str:
    """A short, stable digest of a build's inputs and parameters."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


class BuildStopped(RuntimeError):
    """Raised by a progress hook to stop a build part-way."""


def write_tables(store: TableStore, frames, order: tuple[str, ...],
                 build_id: str, input_fingerprint: str, resume: bool = False,
                 on_written: Callable[[str], None] | None = None,
                 partition_by: dict[str, tuple[str, ...]] | None = None,
                 parallelism: int = 4) -> dict[str, DataFrame]:
    """Write tables under a build ID and return them read back, in ``order``.

    ``frames`` maps names to frames; it is only indexed for tables that are written, so a
    lazy mapping builds nothing for tables a resumed build skips. The tables are
    independent, so up to ``parallelism`` of them are written as concurrent Spark jobs;
    each is committed on its own as soon as its files are in place.

    With ``resume=True`` a table the same build already committed with the same input
    fingerprint is read back instead of rewritten; any other table is written again as a
    whole new version, so a table that was half-written when a run stopped is replaced and
    nothing is appended twice. If a write fails, tables not yet started are skipped and
    the call returns only after every started write has finished, then raises.
    """
    store.create_namespace()
    done = store.completed(build_id, input_fingerprint) if resume else set()
    out: dict[str, DataFrame] = {name: store.read(name, build_id) for name in order if name in done}
    todo = [(name, frames[name]) for name in order if name not in done]
    stopping = threading.Event()

    def write_one(name: str, df: DataFrame) -> DataFrame | None:
        if stopping.is_set():
            return None
        try:
            return store.write(df, name, (partition_by or {}).get(name, ()), build_id=build_id,
                               fingerprint=input_fingerprint, on_written=on_written)
        except BaseException:
            stopping.set()
            raise

    errors: list[BaseException] = []
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(write_one, name, df) for name, df in todo}
        for name, future in futures.items():
            try:
                result = future.result()
            except BaseException as exc:
                errors.append(exc)
                continue
            if result is not None:
                out[name] = result
    if errors:
        raise errors[0]
    return {name: out[name] for name in order}
