"""The cleaning stage: from the nine raw tables to clean operational tables.

Each ``clean_*`` function is lazy and frame-to-frame; ``*_steps`` variants expose the
intermediate frames of a multi-step cleaner so that losses can be reported per step.
The order of steps matters in four places and is kept here:

* inconsistent orders are deleted before statuses become codes (the test reads labels);
* reviews are deduplicated before junk dates are purged, so a review whose surviving
  copy has a junk date is lost;
* locations are backfilled and city names repaired before city and state are dropped
  from customers and sellers;
* orphan reviews are deleted against the *cleaned* orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.dates import ANSWER_TIME_JUNK, CREATION_DATE_JUNK, matches_any
from martforge.functions.ids import blank_expr, strip_quotes, strip_quotes_expr
from martforge.functions.labels import (PAYMENT_CODES, PAYMENT_LOOKUP_ROWS, STATUS_CODES,
                                        STATUS_LOOKUP_ROWS, encode_expr, label_is)
from martforge.operators.grouping import collapse, dedupe
from martforge.operators.membership import (append_rows, backfill_rows, delete_orphans,
                                            mark_members, reconcile, set_summary)
from martforge.operators.rows import delete_matching, delete_where
from martforge.session import write_intermediate
from martforge.sources.tables import drop_columns, lookup_table

ITEM_GROUP_KEYS = ["order_id", "seller_id", "shipping_limit_date", "price", "freight_value",
                   "product_id"]
GEO_ZIP = "geolocation_zip_code_prefix"


# --- orders -------------------------------------------------------------------------

def inconsistent_order() -> Column:
    """TRUE for delivered orders without a customer delivery date and shipped orders without a carrier
    date; never TRUE for NULL or unknown statuses."""
    return ((label_is("order_status", "delivered") & F.col("order_delivered_customer_date").isNull())
            | (label_is("order_status", "shipped") & F.col("order_delivered_carrier_date").isNull()))


def delete_inconsistent_orders(orders: DataFrame) -> DataFrame:
    """Delete orders whose status lacks its date."""
    return delete_where(orders, inconsistent_order())


def encode_order_status(orders: DataFrame) -> DataFrame:
    """Replace ``order_status`` by ``order_status_id`` (int code, NULL when unknown)."""
    return orders.select(*[
        encode_expr("order_status", STATUS_CODES).alias("order_status_id") if c == "order_status"
        else F.col(c) for c in orders.columns])


def clean_orders(orders: DataFrame) -> DataFrame:
    """Strip order-ID quotes, delete inconsistent orders and encode statuses."""
    return encode_order_status(delete_inconsistent_orders(strip_quotes(orders, ["order_id"])))


# --- items --------------------------------------------------------------------------

def clean_order_items(items: DataFrame) -> DataFrame:
    """Strip quotes from order and product IDs, then fold identical item rows into one
    row with ``product_counter`` (rows with a product; a NULL product counts 0)."""
    stripped = strip_quotes(items, ["order_id", "product_id"])
    return collapse(stripped, ITEM_GROUP_KEYS, "product_id", "product_counter")


# --- payments -----------------------------------------------------------------------

def clean_payments(payments: DataFrame) -> DataFrame:
    """Strip order-ID quotes and replace ``payment_type`` by its code ``payment_type_id``."""
    stripped = strip_quotes(payments, ["order_id"])
    return stripped.select(*[
        encode_expr("payment_type", PAYMENT_CODES).alias("payment_type_id") if c == "payment_type"
        else F.col(c) for c in stripped.columns])


# --- reviews ------------------------------------------------------------------------

def purge_bad_creation_dates(reviews: DataFrame) -> DataFrame:
    """Delete reviews whose creation-date text fails any junk test; NULL stays."""
    return delete_matching(reviews, "review_creation_date", CREATION_DATE_JUNK)


def purge_bad_answer_timestamps(reviews: DataFrame) -> DataFrame:
    """Delete reviews whose answer-time text fails any junk test; NULL stays."""
    return delete_matching(reviews, "review_answer_timestamp", ANSWER_TIME_JUNK)


REVIEW_STEP_NAMES = ("dedupe_reviews", "drop_missing_keys", "purge_bad_creation_dates",
                     "purge_bad_answer_timestamps", "delete_orphan_reviews")


def review_keys_present() -> Column:
    """TRUE when both the review ID and the order ID are present (not blank)."""
    return ~(blank_expr("review_id") | blank_expr("order_id"))


def creation_date_ok() -> Column:
    """TRUE unless the creation-date text fails a junk test (NULL text passes)."""
    return ~F.coalesce(matches_any("review_creation_date", CREATION_DATE_JUNK), F.lit(False))


def answer_time_ok() -> Column:
    """TRUE unless the answer-time text fails a junk test (NULL text passes)."""
    return ~F.coalesce(matches_any("review_answer_timestamp", ANSWER_TIME_JUNK), F.lit(False))


def review_steps(reviews: DataFrame, clean_orders_df: DataFrame) -> list[tuple[str, DataFrame]]:
    """The review cleaner as named steps, each the output of the one before."""
    stripped = strip_quotes(reviews, ["order_id"])
    deduped = dedupe(stripped, ["review_id"])
    present = deduped.where(review_keys_present())
    created = present.where(creation_date_ok())
    answered = created.where(answer_time_ok())
    kept = delete_orphans(answered, clean_orders_df, "order_id", "order_id")
    return list(zip(REVIEW_STEP_NAMES, [deduped, present, created, answered, kept]))


def review_step_counts(reviews: DataFrame, clean_orders_df: DataFrame) -> DataFrame:
    """Rows in and out of every review step, from one pass over the deduplicated reviews.

    Each deduplicated review is tagged with whether it passes each later step (the steps
    only delete, so a row survives step k when it passes steps 1..k), and one aggregate
    counts the survivors of every step.
    """
    stripped = strip_quotes(reviews, ["order_id"])
    deduped = dedupe(stripped, ["review_id"])
    flags = deduped.select("order_id", review_keys_present().alias("__k"),
                           creation_date_ok().alias("__c"), answer_time_ok().alias("__a"))
    marked = mark_members(flags, clean_orders_df, "order_id", "order_id")
    is_empty, has_null = set_summary(clean_orders_df, "order_id")
    kept = F.col("__hit") | has_null | (F.col("order_id").isNull() & ~is_empty)
    k, c, a = F.col("__k"), F.col("__c"), F.col("__a")
    outs = marked.agg(F.count(F.lit(1)).alias("o1"), F.count_if(k).alias("o2"),
                      F.count_if(k & c).alias("o3"), F.count_if(k & c & a).alias("o4"),
                      F.count_if(k & c & a & kept).alias("o5"))
    n_in = stripped.agg(F.count(F.lit(1))).scalar()
    names = REVIEW_STEP_NAMES
    ins = [n_in, F.col("o1"), F.col("o2"), F.col("o3"), F.col("o4")]
    entries = [F.struct(F.lit(name).alias("step"), F.lit(i + 1).alias("step_no"),
                        ins[i].alias("rows_in"), F.col(f"o{i + 1}").alias("rows_out"))
               for i, name in enumerate(names)]
    return outs.select(F.inline(F.array(*entries)))


def clean_reviews(reviews: DataFrame, clean_orders_df: DataFrame) -> DataFrame:
    """Strip quotes, keep one row per review ID, drop missing keys, purge junk dates and
    delete reviews of unknown (cleaned) orders."""
    return review_steps(reviews, clean_orders_df)[-1][1]


def _with_reasons(rows: DataFrame, reasons: dict[str, Column]) -> DataFrame:
    """Each row once for every reason that applies to it."""
    given = F.array(*[F.when(condition, F.lit(reason)) for reason, condition in reasons.items()])
    return rows.withColumn("reason", F.explode(F.array_compact(given)))


def rejected_rows(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Raw orders and reviews that cleaning deletes for their content, once for each ``reason``, with
    ``table_name`` and all columns as delivered. Every row is judged on its own, before any deduplication."""
    bad_orders = _with_reasons(orders, {"delete_inconsistent_orders": inconsistent_order()})
    known = mark_members(reviews.withColumn("__id", strip_quotes_expr("order_id")), clean_orders(orders), "__id", "order_id")
    bad_reviews = _with_reasons(known, {
        "drop_missing_keys": blank_expr("review_id") | blank_expr("__id"),
        "purge_bad_creation_dates": ~creation_date_ok(), "purge_bad_answer_timestamps": ~answer_time_ok(),
        "delete_orphan_reviews": F.col("__id").isNotNull() & ~F.col("__hit")}).drop("__id", "__hit")
    return (bad_orders.withColumn("table_name", F.lit("orders"))
            .unionByName(bad_reviews.withColumn("table_name", F.lit("reviews")), allowMissingColumns=True))


# --- places -------------------------------------------------------------------------

def location_backfill(geolocation: DataFrame, customers: DataFrame,
                      sellers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows appended for customer locations, then seller locations, whose zip is unknown.

    The seller rows are tested against geolocation plus the customer rows.
    """
    cust = backfill_rows(customers, geolocation,
                         {"customer_zip_code_prefix": GEO_ZIP, "customer_city": "geolocation_city",
                          "customer_state": "geolocation_state"},
                         "customer_zip_code_prefix", GEO_ZIP)
    with_cust = append_rows(geolocation, cust)
    sell = backfill_rows(sellers, with_cust,
                         {"seller_zip_code_prefix": GEO_ZIP, "seller_city": "geolocation_city",
                          "seller_state": "geolocation_state"},
                         "seller_zip_code_prefix", GEO_ZIP)
    return cust, sell


def zip_key_backfill(geolocation: DataFrame, customers: DataFrame,
                     sellers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Zip-only rows appended for each seller row, then each distinct customer zip,
    whose zip is unknown (the seller step is not made distinct)."""
    sell = backfill_rows(sellers, geolocation, {"seller_zip_code_prefix": GEO_ZIP},
                         "seller_zip_code_prefix", GEO_ZIP, distinct=False)
    with_sell = append_rows(geolocation, sell)
    cust = backfill_rows(customers, with_sell, {"customer_zip_code_prefix": GEO_ZIP},
                         "customer_zip_code_prefix", GEO_ZIP)
    return sell, cust


def repair_city_names(geolocation: DataFrame, customers: DataFrame,
                      on_conflict: str = "error") -> DataFrame:
    """Give a zip's geolocation rows its customers' city where that spelling is unknown."""
    return reconcile(geolocation, customers, GEO_ZIP, "customer_zip_code_prefix",
                     "geolocation_city", "customer_city", on_conflict=on_conflict)


def _cut(df: DataFrame, materialize: bool) -> DataFrame:
    """Cut the lineage by writing ``df`` once as Parquet in the session's shared checkpoint
    folder and reading it back (computing the input once, unlike an unpersisted RDD
    checkpoint, and keeping column statistics for the planner)."""
    if not materialize:
        return df
    return write_intermediate(df)


def place_steps(geolocation: DataFrame, customers: DataFrame, sellers: DataFrame,
                materialize: bool = True) -> list[tuple[str, DataFrame]]:
    """The geolocation cleaner as named steps, each the output of the one before.

    The backfilled table is read several times (by the union, the membership join and the
    NULL summary), so it is stored once; later steps start from the stored rows.
    """
    cust, sell = location_backfill(geolocation, customers, sellers)
    backfilled = _cut(append_rows(append_rows(geolocation, cust), sell), materialize)
    repaired = repair_city_names(backfilled, customers, on_conflict="min")
    deduped = dedupe(repaired, [GEO_ZIP])
    return [("backfill_locations", backfilled), ("repair_city_names_min", repaired),
            ("dedupe_geolocation", deduped)]


def clean_places(geolocation: DataFrame, customers: DataFrame, sellers: DataFrame,
                 materialize: bool = True) -> DataFrame:
    """Backfill unknown zips, repair unknown city spellings (smallest candidate on a
    conflict) and keep one row per zip."""
    return place_steps(geolocation, customers, sellers, materialize)[-1][1]


# --- products -----------------------------------------------------------------------

def category_backfill(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Translation rows appended for each product whose non-NULL category is unknown
    (one row per product, not made distinct)."""
    named = products.where(F.col("product_category_name").isNotNull())
    return backfill_rows(named, translation, {"product_category_name": "product_category_name"},
                         "product_category_name", "product_category_name", distinct=False)


def status_lookup(spark: SparkSession) -> DataFrame:
    """The order-status lookup: codes 1-8 (9 has no row)."""
    return lookup_table(spark, STATUS_LOOKUP_ROWS, "status_type")


def payment_type_lookup(spark: SparkSession) -> DataFrame:
    """The payment-type lookup: codes 1-5."""
    return lookup_table(spark, PAYMENT_LOOKUP_ROWS, "payment_type")


# --- the whole stage ----------------------------------------------------------------

class CleanTables:
    """The cleaned operational tables by lower-case name, each built on first use.

    ``steps`` gives the intermediate frames of the multi-step cleaners and ``inputs`` the
    frames those steps start from, for loss reporting.
    """

    def __init__(self, spark: SparkSession, raw, materialize: bool = True):
        self.spark = spark
        self.raw = raw
        self.materialize = materialize
        self._cache: dict[str, object] = {}

    def _once(self, key: str, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def _places(self) -> list[tuple[str, DataFrame]]:
        def build():
            return place_steps(self.raw["shop_geolocation"], self.raw["shop_customers"],
                               self.raw["shop_sellers"], self.materialize)
        return self._once("places", build)

    def _places_to_report(self) -> list[tuple[str, DataFrame]]:
        """The geolocation steps and the zip-only backfill, for the loss report. After the location
        backfill the latter can add nothing: either every zip is present, or a NULL zip blocks all
        additions. It reads its input several times, so that is stored."""
        *before, (name, places) = self._places()
        places = _cut(places, self.materialize)
        sell, cust = zip_key_backfill(places, self.raw["shop_customers"], self.raw["shop_sellers"])
        return [*before, (name, places), ("backfill_zip_keys", append_rows(append_rows(places, sell), cust))]

    def _reviews(self) -> list[tuple[str, DataFrame]]:
        return self._once("reviews", lambda: review_steps(self.raw["shop_reviews"], self["orders"]))

    def _translation(self) -> DataFrame:
        def build():
            t = self.raw["shop_category_translation"]
            return append_rows(t, category_backfill(self.raw["shop_products"], t))
        return self._once("translation", build)

    def __getitem__(self, name: str) -> DataFrame:
        builders = {
            "orders": lambda: clean_orders(self.raw["shop_orders"]),
            "order_status_types": lambda: status_lookup(self.spark),
            "items": lambda: clean_order_items(self.raw["shop_order_items"]),
            "reviews": lambda: self._reviews()[-1][1],
            "payments": lambda: clean_payments(self.raw["shop_payments"]),
            "payment_types": lambda: payment_type_lookup(self.spark),
            "geolocation": lambda: self._places()[-1][1],
            "customers": lambda: drop_columns(self.raw["shop_customers"],
                                              ["customer_city", "customer_state"]),
            "sellers": lambda: drop_columns(self.raw["shop_sellers"], ["seller_city", "seller_state"]),
            "translation": self._translation,
            "products": lambda: self.raw["shop_products"],
        }
        if name not in builders:
            raise KeyError(name)
        return self._once(f"table:{name}", builders[name])

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in CLEAN_TABLE_ORDER}

    @property
    def steps(self) -> dict[str, list[tuple[str, DataFrame]]]:
        return {
            "orders": [("delete_inconsistent_orders", self["orders"])],
            "items": [("collapse_items", self["items"])],
            "reviews": self._reviews(),
            "geolocation": self._once("reported places", self._places_to_report),
            "translation": [("backfill_categories", self._translation())],
        }

    @property
    def inputs(self) -> dict[str, DataFrame]:
        return {
            "orders": strip_quotes(self.raw["shop_orders"], ["order_id"]),
            "items": self.raw["shop_order_items"],
            "reviews": strip_quotes(self.raw["shop_reviews"], ["order_id"]),
            "geolocation": self.raw["shop_geolocation"],
            "translation": self.raw["shop_category_translation"],
        }


CLEAN_TABLE_ORDER = ("orders", "order_status_types", "items", "reviews", "payments",
                     "payment_types", "geolocation", "customers", "sellers", "translation",
                     "products")


def clean_all(spark: SparkSession, raw, materialize: bool = True) -> CleanTables:
    """Clean the nine raw tables (any mapping keyed by their ``shop_`` names); each
    cleaned table is built on first use."""
    return CleanTables(spark, raw, materialize)
