"""Analyses of buyers, baskets and payments over the cleaned tables.

Repeated rows of the extract never change a result: every table is reduced to the pairs or
totals that a question needs before it meets another table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.ids import strip_quotes
from martforge.jobs.common import cleaned, raw, warehouse_store
from martforge.session import write_intermediate

MONEY = "decimal(38,2)"


def purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned orders with the person and zip of each customer row they belong to."""
    clean = cleaned(spark, source_dir)
    people = (clean["customers"].where(F.col("customer_unique_id").isNotNull())
              .select("customer_id", "customer_unique_id", "customer_zip_code_prefix").distinct())
    orders = clean["orders"].select("order_id", "customer_id", "order_purchase_timestamp")
    return orders.join(people, "customer_id")


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of first purchase, the share of its buyers who buy in each later month."""
    at = F.col("order_purchase_timestamp")
    months = (purchases(spark, source_dir).groupBy("customer_unique_id")
              .agg(F.collect_set(F.year(at) * 12 + F.month(at) - 1).alias("months"))
              .select(F.array_min("months").alias("first"), F.explode("months").alias("month")))
    buyers = months.groupBy("first", "month").agg(F.count("*").alias("buyers"))
    size = F.max(F.when(F.col("month") == F.col("first"), F.col("buyers"))).over(Window.partitionBy("first"))
    cohort = F.date_format(F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)), "yyyy-MM")
    return (buyers.withColumn("cohort_size", size)
            .select(cohort.alias("cohort_month"), (F.col("month") - F.col("first")).alias("months_since"), "buyers",
                    "cohort_size", (F.col("buyers") / F.col("cohort_size")).alias("retention")))


def _score(people: DataFrame, value: Column) -> Column:
    """1 to 5 by the share of ``people`` with a smaller value.

    The people with smaller values are counted over a histogram: within steps of 100 and over
    the totals of these steps, so no task sees more than the distinct values of one step or one
    row per step. Only the values at which the score rises go back to the people.
    """
    counts = people.groupBy(value.alias("value")).agg(F.count("*").alias("n")).withColumn("step", F.floor(F.col("value") / 100))
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    steps = counts.groupBy("step").agg(F.sum("n").alias("n"))
    steps = steps.select("step", before(Window.orderBy("step")).alias("below"), F.sum("n").over(Window.partitionBy()).alias("people"))
    worse = F.col("below") + F.col("within")
    scored = (counts.withColumn("within", before(Window.partitionBy("step").orderBy("value"))).join(steps, "step")
              .select("value", (1 + F.floor(5 * worse / F.col("people"))).alias("score")))
    rises = scored.agg(F.array(*[F.min(F.when(F.col("score") >= s, F.col("value"))) for s in range(2, 6)])).scalar()
    return sum((F.coalesce((rises[i] <= value).cast("int"), F.lit(0)) for i in range(4)), F.lit(1))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every buyer scored from 1 to 5 by how recently, how often and for how much they bought."""
    paid = (cleaned(spark, source_dir)["payments"].distinct().groupBy("order_id")
            .agg(F.sum("payment_value").alias("paid")))
    orders = (purchases(spark, source_dir).groupBy("customer_unique_id", "order_id")
              .agg(F.max(F.to_date("order_purchase_timestamp")).alias("day")))
    people = write_intermediate(
        orders.join(paid, "order_id", "left").groupBy("customer_unique_id")
        .agg(F.max("day").alias("day"), F.count("order_id").alias("orders"),
             F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY).alias("paid_total")), "buyers")
    last = cleaned(spark, source_dir)["orders"].agg(F.max(F.to_date("order_purchase_timestamp"))).scalar()
    people = people.withColumn("recency_days", F.date_diff(last, "day"))
    return people.select("customer_unique_id", "recency_days", "orders", "paid_total",
                         _score(people, -F.col("recency_days")).alias("recency_score"),
                         _score(people, F.col("orders")).alias("frequency_score"),
                         _score(people, F.col("paid_total")).alias("value_score"))


def customer_address_history(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Each person's zips as dated versions, also written to the warehouse namespace.

    Of several zips at one time the smallest counts; returning to an earlier zip starts a new version.
    """
    seen = (purchases(spark, source_dir).groupBy("customer_unique_id", F.col("order_purchase_timestamp").alias("valid_from"))
            .agg(F.min("customer_zip_code_prefix").alias("customer_zip_code_prefix")))
    by_time = Window.partitionBy("customer_unique_id").orderBy("valid_from")
    zip_code = F.col("customer_zip_code_prefix")
    moved = (F.row_number().over(by_time) == 1) | ~F.lag(zip_code).over(by_time).eqNullSafe(zip_code)
    versions = seen.withColumn("moved", moved).where("moved").select(
        "customer_unique_id", F.row_number().over(by_time).alias("version"), "customer_zip_code_prefix", "valid_from",
        F.lead("valid_from").over(by_time).alias("valid_to"))
    return warehouse_store(spark, store_root).write(versions, "customer_addresses")


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose items cost something else than what was paid, or that lack one of the two."""
    items = strip_quotes(raw(spark, source_dir, "shop_order_items"), ["order_id", "product_id"]).distinct()
    payments = strip_quotes(raw(spark, source_dir, "shop_payments"), ["order_id"]).distinct()
    known = lambda amount: F.coalesce(F.col(amount), F.lit(0)).cast("decimal(22,2)")
    missing = lambda amount: F.col(amount).isNull().cast("int")
    amounts = items.select("order_id", (known("price") + known("freight_value")).alias("item"),
                           (missing("price") + missing("freight_value")).alias("unknown"))
    amounts = amounts.unionByName(payments.select("order_id", known("payment_value").alias("paid"),
                                                  missing("payment_value").alias("unknown")), allowMissingColumns=True)
    totals = amounts.groupBy("order_id").agg(
        F.sum("item").cast(MONEY).alias("item_total"), F.sum("paid").cast(MONEY).alias("paid_total"),
        F.sum("unknown").alias("unknown_amounts"))
    difference = F.coalesce("paid_total", F.lit(0)) - F.coalesce("item_total", F.lit(0))
    return (totals.withColumn("difference", difference.cast(MONEY))
            .where("item_total IS NULL OR paid_total IS NULL OR difference <> 0")
            .select("order_id", "item_total", "paid_total", "difference", "unknown_amounts"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders, and how much more often than chance (lift)."""
    held = (cleaned(spark, source_dir)["items"].where("order_id IS NOT NULL AND product_id IS NOT NULL")
            .select("order_id", "product_id").distinct())
    orders = held.groupBy("product_id").agg(F.count("*").alias("n"))
    pairs = (held.withColumnRenamed("product_id", "product_a").join(held.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    for side in "ab":
        pairs = pairs.join(orders.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    all_orders = held.agg(F.count_distinct("order_id")).scalar().cast("double")
    lift = F.col("orders_together") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, goods value and orders by calendar, category and seller state, with all subtotals."""
    clean = cleaned(spark, source_dir)
    bought = clean["orders"].groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("at"))
    sellers = raw(spark, source_dir, "shop_sellers").groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    products = raw(spark, source_dir, "shop_products").groupBy("product_id").agg(
        F.min("product_category_name").alias("product_category_name"))
    sales = (clean["items"].join(bought, "order_id").join(sellers, "seller_id").join(products, "product_id")
             .select("order_id", F.year("at").alias("year"), F.quarter("at").alias("quarter"), F.month("at").alias("month"),
                     "product_category_name", "seller_state", "product_counter",
                     (F.col("price") * F.col("product_counter")).alias("value")))
    calendar, category, state = ["year", "quarter", "month"], "product_category_name", "seller_state"
    # an order has one month, so orders counted by month add up to those of longer periods
    monthly = sales.groupingSets([[*calendar, *some] for some in ([], [category], [state], [category, state])],
                                 *calendar, category, state).agg(
        (F.grouping(category) == 0).alias("by_category"), (F.grouping(state) == 0).alias("by_state"),
        F.sum("product_counter").alias("units"), F.sum("value").alias("value"), F.count_distinct("order_id").alias("orders"))
    kinds = ["by_category", category, "by_state", state]
    level = (F.when(F.grouping("month") == 0, "month").when(F.grouping("quarter") == 0, "quarter")
             .when(F.grouping("year") == 0, "year").otherwise("all"))
    totals = monthly.groupingSets([[*kinds, *calendar[:depth]] for depth in range(4)], *kinds, *calendar).agg(
        level.alias("time_level"), F.sum("units").cast("long").alias("units"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY).alias("goods_value"), F.sum("orders").alias("orders"))
    return totals.select("time_level", *calendar, "by_category", category, "by_state", state, "units", "goods_value", "orders")
