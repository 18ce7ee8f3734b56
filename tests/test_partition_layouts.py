"""Results must not depend on how adaptive execution lays out the shuffles."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from martforge.jobs import audits, cleaning, warehouse
from martforge.jobs.common import count_rows
from martforge.operators.audits import excess_rows
from martforge.operators.grouping import number_rows, ordered_positions
from martforge.sources.schemas import RAW_SCHEMAS
from martforge.sources.tables import conform


@pytest.fixture
def small_partitions(spark):
    """Partition targets so small that shuffles are coalesced to many partitions, as with large data."""
    new = {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
           "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
           "spark.sql.shuffle.partitions": "64", "spark.sql.exchange.reuse": "false"}
    old = {k: spark.conf.get(k) for k in new}
    for k, v in new.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


def test_numbering_an_aggregated_frame_keeps_every_row(small_partitions):
    df = (small_partitions.range(60_000).select((F.col("id") % 9_000).alias("k"), (F.col("id") % 27_000).cast("string").alias("v"),
                                                F.repeat(F.lit("x"), 40).alias("wide")).groupBy("k", "v", "wide").count())
    numbered = number_rows(df, ["k"], "rn").groupBy("k").agg(F.sort_array(F.collect_list("rn")).alias("rns")).collect()
    assert len(numbered) == 9_000
    assert all(r.rns == [1, 2, 3] for r in numbered)


def test_positions_are_complete_without_exchange_reuse(small_partitions):
    df = small_partitions.range(20_000).select(F.pmod(F.xxhash64("id"), F.lit(1 << 40)).alias("v"))
    rows = ordered_positions(df, [F.col("v")]).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 20_001))
    assert [r.v for r in rows] == sorted(r.v for r in rows)


def test_duplicate_audit_agrees_with_a_grouped_count(small_partitions, odd_dir):
    duplicates = audits.audit_duplicate_rows(small_partitions, odd_dir).count()
    assert duplicates == audits.run_audits(small_partitions, odd_dir).where("audit = 'repeated_order_products'").first().offending_rows


def test_excess_rows_counts_each_row_after_the_first(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert sorted((str(r.k), r.stands_for) for r in excess_rows(df, ["k"]).collect()) == [("None", 1), ("a", 2)]
    counts = count_rows({"some": excess_rows(df, ["k"]), "none": excess_rows(df.limit(0), ["k"]), "all": df})
    assert {r.table_name: r.row_count for r in counts.collect()} == {"some": 3, "none": 0, "all": df.count()}


def test_a_missing_or_unreadable_column_is_an_error(spark, sf0001):
    schema = RAW_SCHEMAS["shop_orders"]
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    with pytest.raises(ValueError, match="shop_orders has no column order_delivered_customer_date"):
        conform(orders.drop("order_delivered_customer_date"), schema, "shop_orders")
    assert conform(orders.drop("order_delivered_customer_date"), schema, "shop_orders", lenient=True).count() == orders.count()
    spoiled = orders.withColumn("order_approved_at", F.lit("soon"))
    with pytest.raises(Exception, match="shop_orders.order_approved_at holds a value"):
        conform(spoiled, schema, "shop_orders").collect()


def test_geolocation_is_stored_once(spark, sf0001):
    folder = spark.conf.get("spark.checkpoint.dir")
    stored = lambda: len(glob.glob(os.path.join(folder, "martforge-*")))
    before = stored()
    warehouse.dim_customers(spark, sf0001).count()
    assert stored() - before == 1
    warehouse.empty_warehouse_schema(spark, sf0001).count()
    assert stored() - before == 1


def test_fact_checks_agree_with_the_fact(spark, odd_dir):
    fact = {r.order_key: r["count"] for r in warehouse.fact_sales(spark, odd_dir).groupBy("order_key").count().collect()}
    orders = {r.order_id for r in cleaning.clean_orders(spark, odd_dir).select("order_id").distinct().collect()}
    dropped = {r.order_id for r in warehouse.fact_dropped_orders(spark, odd_dir).collect()}
    assert dropped == orders - set(fact)
    inflated = {r.order_id: r.fact_rows for r in warehouse.fact_grain_inflation(spark, odd_dir).collect()}
    assert inflated == {k: n for k, n in fact.items() if n > 1}
