"""What belongs to each order: its full record, the money received for its products and its expected delivery.

Repeated rows of the extract never change a result.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.ids import strip_quotes
from martforge.jobs.buyers import MONEY
from martforge.jobs.common import cleaned, raw
from martforge.plans.deliveries import predicted_days
from martforge.session import shared_warehouse

#: Deliveries before this day are known; orders from this day on get a prediction.
PREDICT_FROM = dt.date(2018, 6, 18)
#: Keeps microseconds in JSON files.
JSON_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def _listed(rows: DataFrame, name: str, first: tuple[str, ...] = ()) -> DataFrame:
    """Per ``order_id`` the distinct rows as the array ``name``, sorted by the columns ``first`` and then the others."""
    columns = [c for c in rows.columns if c != "order_id"]
    by = [*first, *[c for c in columns if c not in first]]
    lists = (rows.repartition("order_id").distinct().groupBy("order_id")
             .agg(F.sort_array(F.collect_list(F.struct(*by))).alias(name)))
    return lists.withColumn(name, F.transform(name, lambda row: F.struct(*[row[c].alias(c) for c in columns])))


def order_documents(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Each cleaned order as one record with lists of its items, payments and reviews.

    The records are written as JSON, one object per line, to a new folder under ``folder`` (the session's warehouse
    folder by default) and read back. The lists are made before they meet, so that items never multiply payments.
    """
    clean = cleaned(spark, source_dir)
    items = _listed(clean["items"], "items", ("seller_id", "product_id", "shipping_limit_date", "price", "freight_value"))
    records = clean["orders"].repartition("order_id").distinct()
    for lists in (items, _listed(clean["payments"], "payments"), _listed(clean["reviews"], "reviews")):
        name = lists.columns[-1]
        records = records.join(lists, "order_id", "left").withColumn(name, F.coalesce(name, F.array().cast(lists.schema[name].dataType)))
    path = f"{(folder or shared_warehouse(spark)).rstrip('/')}/order_documents/{uuid.uuid4().hex}"
    records.write.mode("errorifexists").options(ignoreNullFields="false", **JSON_TIMES).json(path)
    return spark.read.schema(records.schema).options(mode="FAILFAST", **JSON_TIMES).json(path)


def allocate_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was paid for each order by each payment type, split over the order's products by their cost.

    Amounts are counted in cents. Every share is rounded down, and the cents left over go to the largest fractions that
    were cut off, so the shares add up to what was paid. Payments of orders without items stay whole, without a product.
    """
    cents = lambda amount: F.coalesce(F.sum(amount) * 100, F.lit(0)).cast("decimal(18,0)")
    items = strip_quotes(raw(spark, source_dir, "shop_order_items"), ["order_id", "product_id"]).distinct()
    cost = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    lines = items.groupBy("order_id", "seller_id", "product_id").agg(cents(cost).alias("cost"))
    paid = cleaned(spark, source_dir)["payments"].distinct().groupBy("order_id", "payment_type_id").agg(cents(F.col("payment_value")).alias("paid"))
    split = Window.partitionBy("order_id", "payment_type_id")
    shares = paid.join(lines, "order_id", "left").withColumn("all", F.sum("cost").over(split))
    equal = F.coalesce(F.col("all"), F.lit(0)) == 0
    shares = (shares.withColumn("part", F.when(equal, 1).otherwise(F.col("cost")).cast("decimal(18,0)"))
              .withColumn("whole", F.when(equal, F.count("*").over(split)).otherwise(F.col("all")).cast("decimal(18,0)"))
              .withColumn("cut", F.expr("pmod(paid * part, whole)"))
              .withColumn("share", F.expr("(paid * part - cut) div whole")))
    largest_cut = split.orderBy(F.desc("cut"), F.asc_nulls_first("seller_id"), F.asc_nulls_first("product_id"))
    left_over = F.col("paid") - F.sum("share").over(split)
    amount = F.col("share") + F.when(F.row_number().over(largest_cut) <= left_over, 1).otherwise(0)
    return shares.select("order_id", "payment_type_id", "seller_id", "product_id",
                         (amount.cast("decimal(20,0)") * F.expr("0.01BD")).cast(MONEY).alias("paid_amount"))


def predict_delivery_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days to delivery of the orders bought from ``PREDICT_FROM`` on, as expected at purchase, promised and seen."""
    clean = cleaned(spark, source_dir)
    return predicted_days(clean["orders"], clean["items"], raw(spark, source_dir, "shop_customers"),
                          raw(spark, source_dir, "shop_sellers"), PREDICT_FROM)
