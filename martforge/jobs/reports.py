"""Reporting jobs: sales analytics over the cleaned tables and data-quality profiles of
the raw extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.dates import parse_datetime_text
from martforge.functions.ids import strip_quotes
from martforge.jobs.common import cleaned, raw, raw_all
from martforge.operators.membership import mark_members
from martforge.operators.sketches import distinct_estimate, heavy_hitters
from martforge.plans import cleaning as plan
from martforge.plans import warehouse as wh
from martforge.plans.cleaning import GEO_ZIP
from martforge.sources.schemas import NATURAL_KEYS

# Canceled and unavailable.
LOST_STATUS_CODES = (3, 6)


def _zero_money() -> F.Column:
    return F.lit(0).cast("decimal(22,2)")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _payments_per_order(payments: DataFrame) -> DataFrame:
    """Payment totals pre-aggregated per order ID, so only one row per order moves."""
    return (payments.where(F.col("order_id").isNotNull())
            .groupBy(F.col("order_id").alias("__poid"))
            .agg(F.sum("payment_value").alias("__paid")))


def _sum_paid(name: str) -> F.Column:
    return F.coalesce(F.sum("__paid"), _zero_money()).cast("decimal(22,2)").alias(name)


def monthly_order_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase month (yyyy-MM): cleaned orders and the payments made for them."""
    clean = cleaned(spark, source_dir)
    pairs = (clean["orders"].where(F.col("order_id").isNotNull())
             .select("order_id", F.date_format("order_purchase_timestamp", "yyyy-MM").alias("month"))
             .distinct())
    paid = _payments_per_order(clean["payments"])
    return (pairs.join(paid, F.col("order_id") == F.col("__poid"), "left")
            .groupBy("month").agg(F.count(F.lit(1)).alias("orders"), _sum_paid("payment_total")))


def sales_by_customer_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer state of the customer dimension: cleaned orders and their payments."""
    clean = cleaned(spark, source_dir)
    states = (wh.dim_customers(clean["customers"], clean["geolocation"])
              .select(F.col("customer_id").alias("__cid"), "customer_state").distinct())
    pairs = (clean["orders"].where(F.col("order_id").isNotNull()).select("order_id", "customer_id")
             .join(states, F.col("customer_id") == F.col("__cid"), "inner")
             .select("order_id", "customer_state").distinct())
    paid = _payments_per_order(clean["payments"])
    return (pairs.join(paid, F.col("order_id") == F.col("__poid"), "left")
            .groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"),
                                           _sum_paid("payment_total")))


def seller_item_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: units, item rows, distinct orders, goods value and freight.

    Plain combinable aggregates: a seller holding a tenth of all rows is reduced map-side.
    """
    items = cleaned(spark, source_dir)["items"]
    zero = F.lit(0).cast("decimal(38,2)")
    return items.groupBy("seller_id").agg(
        F.sum("product_counter").alias("units"),
        F.count(F.lit(1)).alias("item_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum(F.col("price") * F.col("product_counter")), zero)
        .cast("decimal(38,2)").alias("goods_value"),
        F.coalesce(F.sum(F.col("freight_value") * F.col("product_counter")), zero)
        .cast("decimal(38,2)").alias("freight_value_total"))


def seller_cancellation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller and final status code: the orders that hold its items, and the share of all its
    orders that were canceled or unavailable."""
    clean = cleaned(spark, source_dir)
    orders = clean["orders"].select("order_id", "order_status_id").distinct()
    matched = clean["items"].select("seller_id", "order_id").distinct().join(orders, "order_id")
    lost = F.coalesce(F.col("order_status_id").isin(*LOST_STATUS_CODES), F.lit(False))
    per_seller = (matched.groupBy("seller_id", "order_id").agg(F.max(lost.cast("int")).alias("lost"))
                  .groupBy("seller_id").agg(F.count(F.lit(1)).alias("seller_orders"), F.avg("lost").alias("cancellation_rate")))
    return (matched.groupBy("seller_id", "order_status_id").agg(F.count(F.lit(1)).alias("orders"))
            .join(per_seller, "seller_id")
            .select("seller_id", "order_status_id", "orders", "seller_orders", "cancellation_rate"))


def category_sales_translated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product category: units and goods value, with the English name if known."""
    clean = cleaned(spark, source_dir)
    products = clean["products"].select(F.col("product_id").alias("__pid"), "product_category_name")
    per_category = (clean["items"].join(products, F.col("product_id") == F.col("__pid"), "inner")
                    .groupBy("product_category_name").agg(
                        F.sum("product_counter").alias("units"),
                        F.sum(F.col("price") * F.col("product_counter")).cast("decimal(38,2)")
                        .alias("goods_value")))
    english = (raw(spark, source_dir, "shop_category_translation")
               .groupBy(F.col("product_category_name").alias("__cat"))
               .agg(F.min("product_category_name_english").alias("english_name")))
    return (per_category.join(english, F.col("product_category_name") == F.col("__cat"), "left")
            .select("product_category_name", "english_name", "units", "goods_value"))


def delivery_delay_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer state: delivered orders, late ones and the mean delay in days."""
    clean = cleaned(spark, source_dir)
    states = (wh.dim_customers(clean["customers"], clean["geolocation"])
              .select(F.col("customer_id").alias("__cid"), "customer_state"))
    delivered = (clean["orders"]
                 .where((F.col("order_status_id") == 7)
                        & F.col("order_delivered_customer_date").isNotNull()
                        & F.col("order_estimated_delivery_date").isNotNull())
                 .select("order_id", "customer_id",
                         F.datediff(F.to_date("order_delivered_customer_date"),
                                    F.to_date("order_estimated_delivery_date")).alias("delay")))
    triples = (delivered.join(states, F.col("customer_id") == F.col("__cid"), "inner")
               .select("order_id", "customer_state", "delay").distinct())
    return triples.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(F.col("delay") > 0).alias("late"),
        F.avg("delay").cast("double").alias("mean_delay_days"))


def review_score_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: reviews on orders holding its items, and their mean score."""
    clean = cleaned(spark, source_dir)
    pairs = clean["items"].select("seller_id", "order_id").distinct()
    reviews = clean["reviews"].select(F.col("order_id").alias("__roid"), "review_score")
    return (pairs.join(reviews, F.col("order_id") == F.col("__roid"), "inner")
            .groupBy("seller_id").agg(F.count(F.lit(1)).alias("reviews"),
                                      F.avg("review_score").cast("double").alias("mean_score")))


def payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payment type code: payments, orders, total value and mean instalments."""
    clean = cleaned(spark, source_dir)
    per_type = clean["payments"].groupBy("payment_type_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("payment_value"), _zero_money()).cast("decimal(22,2)").alias("total_value"),
        F.avg("payment_installments").cast("double").alias("mean_installments"))
    labels = clean["payment_types"].select(F.col("id").alias("__id"), "payment_type")
    return (per_type.join(F.broadcast(labels), F.col("payment_type_id") == F.col("__id"), "left")
            .select("payment_type_id", "payment_type", "payments", "orders", "total_value",
                    "mean_installments"))


def purchases_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned orders per weekday of purchase, through the calendar dimension."""
    clean = cleaned(spark, source_dir)
    pairs = (clean["orders"].where(F.col("order_id").isNotNull())
             .select("order_id", F.to_date("order_purchase_timestamp").alias("__d")).distinct())
    cal = wh.dim_date(spark).select("date_full", "day_of_week", "day_name")
    return (pairs.join(F.broadcast(cal), F.col("__d") == F.col("date_full"), "inner")
            .groupBy("day_of_week", "day_name").agg(F.count(F.lit(1)).alias("orders")))


def order_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned orders per status code with the lookup label (none for code 9 or NULL)."""
    clean = cleaned(spark, source_dir)
    per_code = clean["orders"].groupBy("order_status_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("order_id").alias("distinct_orders"))
    labels = clean["order_status_types"].select(F.col("id").alias("__id"), "status_type")
    return (per_code.join(F.broadcast(labels), F.col("order_status_id") == F.col("__id"), "left")
            .select("order_status_id", "status_type", "orders", "distinct_orders"))


def repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """People (customer unique IDs) with more than one distinct cleaned order."""
    clean = cleaned(spark, source_dir)
    people = (raw(spark, source_dir, "shop_customers")
              .select(F.col("customer_id").alias("__cid"), "customer_unique_id").distinct())
    orders = clean["orders"].select("order_id", "customer_id")
    return (orders.join(people, F.col("customer_id") == F.col("__cid"), "inner")
            .groupBy("customer_unique_id")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("customer_id").alias("customer_ids"))
            .where(F.col("orders") > 1))


def zip_city_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw geolocation zips whose points name more than one distinct city."""
    geo = raw(spark, source_dir, "shop_geolocation")
    return (geo.groupBy(GEO_ZIP).agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct("geolocation_city").alias("distinct_cities"),
        F.min("geolocation_city").alias("first_city"),
        F.max("geolocation_city").alias("last_city"))
        .where(F.col("distinct_cities") > 1))


def customer_zip_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer state: customers whose zip is NULL or unknown to geolocation."""
    customers = raw(spark, source_dir, "shop_customers")
    marked = mark_members(customers, raw(spark, source_dir, "shop_geolocation"),
                          "customer_zip_code_prefix", GEO_ZIP)
    missing = ~F.col("__hit")
    return marked.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(missing).alias("missing"),
        F.count_distinct(F.when(missing, F.col("customer_zip_code_prefix"))).alias("missing_zips"))


def cleaning_loss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows entering and leaving each cleaning step, in order, per table.

    Review steps are counted in one pass over the deduplicated reviews. Of the other tables, the input and the
    result of each step are counted once; what leaves a step enters the next one.
    """
    clean = cleaned(spark, source_dir)
    inputs, steps = clean.inputs, clean.steps
    counts = [df.agg(F.count("*").alias("rows_out"))
              .select(F.lit(table).alias("table_name"), F.lit(step).alias("step"), F.lit(i).alias("step_no"), "rows_out")
              for table in ("orders", "items", "geolocation", "translation")
              for i, (step, df) in enumerate([("input", inputs[table]), *steps[table]])]
    before = F.lag("rows_out").over(Window.partitionBy("table_name").orderBy("step_no"))
    reviews = plan.review_step_counts(clean.raw["shop_reviews"], clean["orders"]).select(F.lit("reviews").alias("table_name"), "*")
    return (_union(counts).withColumn("rows_in", before).where("step_no > 0").unionByName(reviews)
            .select("table_name", "step", F.col("step_no").cast("int"), "rows_in", "rows_out"))


# The references between raw tables: (child table, child column, parent table, parent column).
RELATIONS = (
    ("shop_order_items", "order_id", "shop_orders", "order_id"),
    ("shop_payments", "order_id", "shop_orders", "order_id"),
    ("shop_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_order_items", "product_id", "shop_products", "product_id"),
    ("shop_order_items", "seller_id", "shop_sellers", "seller_id"),
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("shop_customers", "customer_zip_code_prefix", "shop_geolocation", GEO_ZIP),
    ("shop_sellers", "seller_zip_code_prefix", "shop_geolocation", GEO_ZIP),
    ("shop_products", "product_category_name", "shop_category_translation", "product_category_name"),
)
QUOTED_ID_COLUMNS = ("order_id", "product_id")


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reference between raw tables: child rows, NULL keys, orphan rows and keys.

    Child keys are counted per distinct value before the join, so repeated keys move once.
    """
    tables = raw_all(spark, source_dir)
    parts = []
    for child, ckey, parent, pkey in RELATIONS:
        c = tables[child].select(F.col(ckey).alias("__k"))
        p = tables[parent].select(F.col(pkey).alias("__p"))
        if ckey in QUOTED_ID_COLUMNS:
            c = strip_quotes(c, ["__k"])
        if pkey in QUOTED_ID_COLUMNS:
            p = strip_quotes(p, ["__p"])
        per_key = c.groupBy("__k").agg(F.count(F.lit(1)).alias("__n"))
        parents = p.where(F.col("__p").isNotNull()).distinct().withColumn("__hit", F.lit(True))
        marked = per_key.join(parents, F.col("__k") == F.col("__p"), "left")
        orphan = F.col("__k").isNotNull() & F.col("__hit").isNull()
        parts.append(marked.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("__k").isNull(), F.col("__n"))), F.lit(0))
            .cast("bigint").alias("null_keys"),
            F.coalesce(F.sum(F.when(orphan, F.col("__n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_keys"),
        ).select(F.lit(f"{child}.{ckey}->{parent}.{pkey}").alias("relation"), "child_rows",
                 "null_keys", "orphan_rows", "orphan_keys"))
    return _union(parts)


def key_uniqueness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table: rows, distinct rows, NULL keys, distinct keys and repeated keys.

    Whole rows are first reduced to distinct rows with their multiplicity, and keys are
    counted from that smaller frame.
    """
    tables = raw_all(spark, source_dir)
    parts = []
    for name, keys in NATURAL_KEYS.items():
        df = tables[name]
        cols = [c for c in df.columns]
        per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
        any_null = None
        for k in keys:
            any_null = F.col(k).isNull() if any_null is None else (any_null | F.col(k).isNull())
        row_stats = per_row.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.coalesce(F.sum(F.when(any_null, F.col("__n"))), F.lit(0)).cast("bigint").alias("null_keys"))
        per_key = (per_row.where(~any_null).groupBy(*keys)
                   .agg(F.sum("__n").alias("__kn")))
        key_stats = per_key.agg(F.struct(
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(F.col("__kn") > 1).alias("repeated_keys"))).scalar()
        parts.append(row_stats.select(
            F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
            "rows", "distinct_rows", "null_keys",
            key_stats.getField("distinct_keys").alias("distinct_keys"),
            key_stats.getField("repeated_keys").alias("repeated_keys")))
    return _union(parts)


# Key columns profiled by the distinct-count estimate, per raw table.
KEY_COLUMNS = (
    ("shop_orders", ("order_id", "customer_id")),
    ("shop_order_items", ("order_id", "product_id", "seller_id")),
    ("shop_payments", ("order_id",)),
    ("shop_reviews", ("review_id", "order_id")),
    ("shop_customers", ("customer_id", "customer_unique_id")),
    ("shop_sellers", ("seller_id",)),
    ("shop_geolocation", (GEO_ZIP,)),
    ("shop_products", ("product_id",)),
)


def approx_distinct_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw key column: exact rows and estimated distinct non-NULL values.

    One scan per table builds one theta sketch per column; only the sketches shuffle.
    """
    tables = raw_all(spark, source_dir)
    parts = []
    for table, columns in KEY_COLUMNS:
        df = tables[table]
        aggs = [F.count(F.lit(1)).alias("rows")]
        aggs += [distinct_estimate(c).alias(f"__e{i}")
                 for i, c in enumerate(columns)]
        entries = [F.struct(F.lit(c).alias("column_name"),
                            F.col(f"__e{i}").alias("approx_distinct"))
                   for i, c in enumerate(columns)]
        parts.append(df.agg(*aggs).select(F.lit(table).alias("table_name"), "rows",
                                          F.inline(F.array(*entries))))
    return _union(parts).select("table_name", "column_name", "rows", "approx_distinct")


def approx_heavy_sellers(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least 1% of raw item rows, with their share."""
    items = raw(spark, source_dir, "shop_order_items").select("seller_id")
    return heavy_hitters(items, "seller_id", min_share, "share_est")


def approx_distinct_buyers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer state: exact customer rows and estimated distinct people."""
    customers = raw(spark, source_dir, "shop_customers")
    return customers.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("customers"),
        distinct_estimate("customer_unique_id").alias("approx_buyers"))


def seller_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: delivered orders, how many reached the carrier after the seller's
    shipping limit or the customer after the promised date, and the mean carrier delay.

    An order counts once per seller; the seller's limit in an order is the latest
    shipping limit among its item rows. Delays are whole calendar days (negative is early).
    """
    clean = cleaned(spark, source_dir)
    limits = (clean["items"].where(F.col("seller_id").isNotNull() & F.col("order_id").isNotNull())
              .groupBy("seller_id", F.col("order_id").alias("__oid"))
              .agg(F.max("shipping_limit_date").alias("__limit")))
    delivered = (clean["orders"]
                 .where((F.col("order_status_id") == 7) & F.col("order_delivered_carrier_date").isNotNull())
                 .select("order_id", "order_delivered_carrier_date", "order_delivered_customer_date",
                         "order_estimated_delivery_date").distinct())
    joined = limits.join(delivered, F.col("__oid") == F.col("order_id"), "inner")
    carrier_delay = F.datediff(F.to_date("order_delivered_carrier_date"), F.to_date("__limit"))
    customer_late = (F.to_date("order_delivered_customer_date")
                     > F.to_date("order_estimated_delivery_date"))
    return joined.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("delivered_orders"),
        F.count_distinct(F.when(carrier_delay > 0, F.col("order_id"))).alias("late_to_carrier"),
        F.count_distinct(F.when(customer_late, F.col("order_id"))).alias("late_to_customer"),
        F.avg(carrier_delay).cast("double").alias("mean_carrier_delay_days"))


def category_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product category and purchase month: units, goods value and distinct orders.

    Built from the collapsed items rather than the fact, so payments and reviews do not
    multiply the measures. An order whose rows carry two purchase months counts in both.
    """
    clean = cleaned(spark, source_dir)
    months = (clean["orders"].where(F.col("order_id").isNotNull())
              .select(F.col("order_id").alias("__oid"),
                      F.date_format("order_purchase_timestamp", "yyyy-MM").alias("month"))
              .distinct())
    products = clean["products"].select(F.col("product_id").alias("__pid"), "product_category_name")
    lines = (clean["items"].join(products, F.col("product_id") == F.col("__pid"), "inner")
             .join(months, F.col("order_id") == F.col("__oid"), "inner"))
    return lines.groupBy("product_category_name", "month").agg(
        F.sum("product_counter").alias("units"),
        F.sum(F.col("price") * F.col("product_counter")).cast("decimal(38,2)").alias("goods_value"),
        F.count_distinct("order_id").alias("orders"))


def review_response_times(spark: SparkSession, source_dir: str,
                          accuracy: int = 10000) -> DataFrame:
    """Per review score of the cleaned reviews: how many reviews have both dates as valid
    date-times, and the median and 90th-percentile hours from creation to answer.

    Percentiles come from ``percentile_approx`` (a mergeable sketch whose rank error is at
    most 1/accuracy), so no score's values are ever gathered in one place.
    """
    reviews = cleaned(spark, source_dir)["reviews"]
    hours = F.timestamp_diff("SECOND", parse_datetime_text("review_creation_date"),
                             parse_datetime_text("review_answer_timestamp")) / 3600.0
    timed = reviews.select("review_score", hours.alias("hours")).where(F.col("hours").isNotNull())
    return timed.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.percentile_approx("hours", 0.5, accuracy).cast("double").alias("median_hours"),
        F.percentile_approx("hours", 0.9, accuracy).cast("double").alias("p90_hours"))


def seller_review_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller and purchase month: reviews on orders holding the seller's items and
    their mean score, to spot sellers whose ratings fall.

    Each (seller, order) pair counts once however many item rows it has; an order whose
    rows carry two purchase months counts in both.
    """
    clean = cleaned(spark, source_dir)
    pairs = (clean["items"].where(F.col("order_id").isNotNull())
             .select("seller_id", "order_id").distinct())
    months = (clean["orders"].where(F.col("order_id").isNotNull())
              .select(F.col("order_id").alias("__oid"),
                      F.date_format("order_purchase_timestamp", "yyyy-MM").alias("month"))
              .distinct())
    reviews = clean["reviews"].select(F.col("order_id").alias("__roid"), "review_score")
    return (pairs.join(months, F.col("order_id") == F.col("__oid"), "inner")
            .join(reviews, F.col("order_id") == F.col("__roid"), "inner")
            .groupBy("seller_id", "month")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg("review_score").cast("double").alias("mean_score")))


def freight_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer state of the customer dimension: goods value, freight and freight as
    a share of goods value, from the collapsed items of cleaned orders.

    Items meet orders through distinct (order, customer) pairs and customers through
    distinct (customer, state) pairs, so repeated order or customer rows do not multiply
    the sums; a customer listed in two states counts in both. Rows without a price or
    freight are left out of the respective sum.
    """
    clean = cleaned(spark, source_dir)
    owners = (clean["orders"].where(F.col("order_id").isNotNull())
              .select(F.col("order_id").alias("__oid"), "customer_id").distinct())
    states = (wh.dim_customers(clean["customers"], clean["geolocation"])
              .select(F.col("customer_id").alias("__cid"), "customer_state").distinct())
    lines = (clean["items"].join(owners, F.col("order_id") == F.col("__oid"), "inner")
             .join(states, F.col("customer_id") == F.col("__cid"), "inner"))
    zero = F.lit(0).cast("decimal(38,2)")
    sums = lines.groupBy("customer_state").agg(
        F.coalesce(F.sum(F.col("price") * F.col("product_counter")), zero)
        .cast("decimal(38,2)").alias("goods_value"),
        F.coalesce(F.sum(F.col("freight_value") * F.col("product_counter")), zero)
        .cast("decimal(38,2)").alias("freight_value"))
    share = F.when(F.col("goods_value") > 0,
                   F.col("freight_value").cast("double") / F.col("goods_value").cast("double"))
    return sums.select("customer_state", "goods_value", "freight_value", share.alias("freight_share"))


def complaint_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of bad reviews (score 1 or 2), with how much more often they stand in bad reviews than chance has it.

    A review counts once, however often it was delivered, and so does a word within it.
    """
    text = ["review_comment_title", "review_comment_message"]
    reviews = (raw(spark, source_dir, "shop_reviews").where("review_score IS NOT NULL")
               .select("review_id", "review_score", *text).distinct())
    found = F.concat(*[F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0)) for c in text])
    reviews = reviews.select((F.col("review_score") <= 2).alias("bad"), F.array_distinct(F.transform(found, F.lower)).alias("words"))
    worded = reviews.where(F.size("words") > 0)
    bad_share = worded.agg(F.count_if("bad") / F.count("*")).scalar()
    counts = worded.select("bad", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("bad").alias("bad_reviews"), F.count("*").alias("reviews"))
    return counts.where("bad_reviews > 0").withColumn("lift", F.col("bad_reviews") / F.col("reviews") / bad_share)
