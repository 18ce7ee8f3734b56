"""Reports on where buyers and sellers are, from the raw places and the cleaned orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.ids import strip_quotes
from martforge.functions.names import plain_name
from martforge.jobs.common import cleaned, raw
from martforge.operators.components import connected_components
from martforge.operators.medians import group_medians
from martforge.operators.nearest import distance_km, nearest
from martforge.operators.spelling import one_edit_apart
from martforge.session import write_intermediate
from martforge.sources.store import TableStore

#: Width of the steps in which distances are reported.
STEP_KM = 100
#: The tables that name cities, with the start of their column names.
CITY_TABLES = {"shop_customers": "customer", "shop_sellers": "seller", "shop_geolocation": "geolocation"}


def zip_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """One point per zip, ``lat`` and ``lng``: the medians of all its points, so a few wrong ones don't matter."""
    places = raw(spark, source_dir, "shop_geolocation").select(
        F.col("geolocation_zip_code_prefix").alias("zip"), F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))
    return write_intermediate(group_medians(places, "zip", ["lat", "lng"]), "zip-points")


def freight_by_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments, mean freight and mean days to delivery by the distance between seller and buyer.

    A shipment is what one seller sends for one order. Distances without a point for one of the zips are null.
    """
    items = strip_quotes(raw(spark, source_dir, "shop_order_items"), ["order_id", "product_id"]).distinct()
    freight = items.groupBy("order_id", "seller_id").agg(F.sum("freight_value").cast("double").alias("freight"))
    sellers = raw(spark, source_dir, "shop_sellers").select("seller_id", F.col("seller_zip_code_prefix").alias("seller_zip")).distinct()
    buyers = raw(spark, source_dir, "shop_customers").select("customer_id", F.col("customer_zip_code_prefix").alias("buyer_zip")).distinct()
    times = [F.col("order_purchase_timestamp").alias("bought"), F.col("order_delivered_customer_date").alias("arrived")]
    orders = cleaned(spark, source_dir)["orders"].select("order_id", "customer_id", *times).distinct()
    shipments = (orders.join(buyers, "customer_id").drop("customer_id").distinct()
                 .join(freight, "order_id").join(sellers, "seller_id"))
    points = zip_points(spark, source_dir)
    for side in ("seller", "buyer"):
        shipments = shipments.join(points.toDF(f"{side}_zip", f"{side}_lat", f"{side}_lng"), f"{side}_zip", "left")
    distance = distance_km(*[F.col(f"{side}_{c}") for side in ("seller", "buyer") for c in ("lat", "lng")])
    step = (F.floor(distance / STEP_KM) * STEP_KM).cast("int")
    return shipments.groupBy(step.alias("distance_from_km")).agg(
        F.count("*").alias("shipments"), F.avg("freight").alias("mean_freight"),
        F.avg(F.date_diff(F.to_date("arrived"), F.to_date("bought"))).alias("mean_delivery_days"))


def nearest_sellers(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest sellers of every zip where customers live."""
    points = zip_points(spark, source_dir)
    zips = raw(spark, source_dir, "shop_customers").select(F.col("customer_zip_code_prefix").alias("zip")).distinct().join(points, "zip")
    # a seller with several addresses is known by each of them
    sellers = raw(spark, source_dir, "shop_sellers").select("seller_id", F.col("seller_zip_code_prefix").alias("zip")).distinct()
    found = nearest(zips, sellers.join(points, "zip"), "zip", "seller_id", k)
    return found.select(F.col("zip").alias("customer_zip_code_prefix"), F.col("rank").alias("seller_rank"), "seller_id", "distance_km")


def _city_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows ``n`` of all tables together that have each ``city`` and ``zip``, stored once."""
    rows = reduce(DataFrame.unionByName, [raw(spark, source_dir, table).select(
        F.col(f"{name}_city").alias("city"), F.col(f"{name}_zip_code_prefix").alias("zip")) for table, name in CITY_TABLES.items()])
    return write_intermediate(rows.where("city IS NOT NULL").groupBy("city", "zip").agg(F.count("*").alias("n")), "cities")


def misspelled_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """City names that differ in one character, with the rows that have each and the zips that have both."""
    seen = _city_counts(spark, source_dir)
    pairs = write_intermediate(one_edit_apart(seen, "city"), "pairs")
    zips = seen.select("city", "zip")
    shared = (pairs.join(zips.toDF("a", "zip"), "a").join(zips.toDF("b", "zip"), ["b", "zip"])
              .groupBy("a", "b").agg(F.count("*").alias("shared_zips")))
    counts = seen.groupBy("city").agg(F.sum("n").alias("n"))
    return (pairs.join(counts.toDF("a", "rows_a"), "a").join(counts.toDF("b", "rows_b"), "b").join(shared, ["a", "b"], "left")
            .select(F.col("a").alias("city_a"), F.col("b").alias("city_b"), "rows_a", "rows_b", F.coalesce("shared_zips", F.lit(0)).alias("shared_zips")))


def unify_city_names(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """One name for all spellings of a city; customers, sellers and geolocation are also written with these names.

    Spellings that differ in case, accents or white space are one, and so are those that differ in one character and
    share a zip, also through others between them. The most frequent one, in plain letters, names the city.
    """
    seen = write_intermediate(_city_counts(spark, source_dir).withColumn("plain", plain_name("city")), "plain-cities")
    zips = seen.select("plain", "zip").distinct()
    links = (one_edit_apart(seen, "plain").join(zips.toDF("a", "zip"), "a").join(zips.toDF("b", "zip"), ["b", "zip"])
             .select("a", "b").distinct())
    members = connected_components(write_intermediate(links, "city-links")).withColumnRenamed("node", "plain")
    forms = (seen.groupBy("plain").agg(F.sum("n").alias("n")).join(members, "plain", "left")
             .withColumn("component", F.coalesce("component", "plain")))
    names = forms.groupBy("component").agg(F.min(F.struct(-F.col("n"), "plain")).getField("plain").alias("city_name"))
    plain_names = forms.join(names, "component").select("plain", "city_name")
    cities = write_intermediate(seen.select(F.col("city").alias("city_spelling"), "plain").distinct().join(plain_names, "plain")
                                .select("city_spelling", "city_name"), "city-names")
    store = TableStore(spark, "shop_places", store_root)
    for table, name in CITY_TABLES.items():
        rows = raw(spark, source_dir, table)
        named = rows.join(cities, F.col(f"{name}_city") == F.col("city_spelling"), "left")
        store.write(named.withColumn(f"{name}_city", F.col("city_name")).select(*rows.columns), table.removeprefix("shop_"))
    return cities
