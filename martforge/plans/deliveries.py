"""How long deliveries take, learned from those already known."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group's mean counts as much as the mean of the wider group once it has so many deliveries.
TRUST = 50
#: Of orders bought less than this before the last known delivery, only the quick ones have arrived, so none teaches.
SETTLED_DAYS = 60


def predicted_days(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, start: dt.date) -> DataFrame:
    """Per order bought from ``start`` on: ``predicted_days``, ``promised_days`` and ``actual_days`` (null if undelivered).

    The time between two states is their mean over earlier deliveries, drawn towards the mean of the buyer's state, and
    that towards the mean of all, the more so the fewer deliveries there are. Of several sellers, the one with the
    dearest freight counts. Nothing that happens from ``start`` on changes a prediction, nor does anything that is
    learned of an order after its purchase. Without any known delivery, the promised time is expected.
    """
    days = lambda date: F.date_diff(F.to_date(date), F.to_date("bought"))
    dates = {"bought": "order_purchase_timestamp", "arrived": "order_delivered_customer_date", "promised": "order_estimated_delivery_date"}
    states = customers.groupBy("customer_id").agg(F.min("customer_state").alias("buyer_state"))
    bought = (orders.join(states, "customer_id", "left").groupBy("order_id")
              .agg(*[F.min(column).alias(name) for name, column in dates.items()], F.min("buyer_state").alias("buyer_state")))
    homes = sellers.groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    senders = (items.join(homes, "seller_id").groupBy("order_id")
               .agg(F.max(F.struct("freight_value", "seller_state")).getField("seller_state").alias("seller_state")))
    bought = bought.join(senders, "order_id", "left").select(
        "order_id", "bought", "arrived", days("arrived").alias("actual_days"), days("promised").alias("promised_days"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("buyer_state", "seller_state")])

    known = bought.where((F.col("arrived") < F.lit(start)) & (F.col("bought") < F.date_sub(F.lit(start), SETTLED_DAYS)))
    routes = known.groupBy("buyer_state", "seller_state").agg(F.sum("actual_days").alias("days"), F.count("*").alias("n"))
    overall = routes.agg(F.sum("days") / F.sum("n")).scalar()
    drawn = lambda wider: (F.col("days") + TRUST * wider) / (F.col("n") + TRUST)
    by_buyer = routes.groupBy("buyer_state").agg(F.sum("days").alias("days"), F.sum("n").alias("n")).select("buyer_state", drawn(overall).alias("buyer_mean"))
    by_route = routes.join(by_buyer, "buyer_state").select("buyer_state", "seller_state", drawn(F.col("buyer_mean")).alias("route_mean"))
    expected = F.coalesce("route_mean", "buyer_mean", overall, "promised_days", F.lit(0))
    return (bought.where(F.col("bought") >= F.lit(start))
            .join(by_buyer, "buyer_state", "left").join(by_route, ["buyer_state", "seller_state"], "left")
            .select("order_id", F.greatest(expected, F.lit(0)).cast("double").alias("predicted_days"), "promised_days", "actual_days"))
