"""Hand-built edge cases for the cleaning and warehouse operators; every row, ID, city and
category name here is made up for the tests."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martforge.operators.audits import duplicate_keys, duplicate_rows
from martforge.operators.grouping import collapse, dedupe, delete_first_n
from martforge.operators.membership import backfill_rows, reconcile
from martforge.plans import warehouse as wh
from martforge.plans.cleaning import (category_backfill, delete_inconsistent_orders,
                                      payment_type_lookup, status_lookup)
from martforge.sources.schemas import RAW_SCHEMAS

TS = dt.datetime(2017, 5, 1, 10, 0, 0)


def test_inconsistent_orders(spark):
    schema = RAW_SCHEMAS["shop_orders"]
    rows = [("o1", "c", "delivered", TS, TS, TS, None, TS),
            ("o2", "c", "shipped", TS, TS, None, None, TS),
            ("o3", "c", "delivered", TS, TS, None, TS, TS),
            ("o4", "c", None, TS, None, None, None, TS)]
    out = delete_inconsistent_orders(spark.createDataFrame(rows, schema))
    assert sorted(r.order_id for r in out.collect()) == ["o3", "o4"]


def test_location_backfill_is_distinct(spark):
    geo = spark.createDataFrame([("1", "x", "S")], "z string, c string, s string")
    cust = spark.createDataFrame([("9", "a", "S"), ("9", "a", "S"), ("9", "b", "S")],
                                 "cz string, cc string, cs string")
    added = backfill_rows(cust, geo, {"cz": "z", "cc": "c", "cs": "s"}, "cz", "z")
    assert sorted(tuple(r) for r in added.collect()) == [("9", "a", "S"), ("9", "b", "S")]


def test_zip_backfill_counts_every_seller_unless_distinct(spark):
    geo = spark.createDataFrame([("1",)], "z string")
    sellers = spark.createDataFrame([("s1", "9"), ("s2", "9")], "seller_id string, sz string")
    assert backfill_rows(sellers, geo, {"sz": "z"}, "sz", "z", distinct=False).count() == 2
    assert backfill_rows(sellers, geo, {"sz": "z"}, "sz", "z", distinct=True).count() == 1


def test_category_backfill_one_row_per_product(spark):
    products = spark.createDataFrame([("p1", "novo"), ("p2", "novo"), ("p3", "novo"), ("p4", None)],
                                     "product_id string, product_category_name string")
    translation = spark.createDataFrame([("velho", "old")], RAW_SCHEMAS["shop_category_translation"])
    assert [r.product_category_name for r in category_backfill(products, translation).collect()] == ["novo"] * 3


@pytest.mark.parametrize("geo_rows,cust_rows,expected", [
    ([("1", "x"), ("2", "b")], [("1", "a"), ("2", "b")], [("1", "a"), ("2", "b")]),
    ([("1", "x"), ("2", "b")], [("1", "b"), ("2", "b")], [("1", "x"), ("2", "b")]),
    ([("1", "x"), ("2", None)], [("1", "a"), ("2", "b")], [("1", "x"), ("2", None)]),
])
def test_city_repair_cases(spark, geo_rows, cust_rows, expected):
    geo = spark.createDataFrame(geo_rows, "zip string, city string")
    cust = spark.createDataFrame(cust_rows, "czip string, ccity string")
    out = reconcile(geo, cust, "zip", "czip", "city", "ccity")
    assert sorted(tuple(r) for r in out.collect()) == expected


def test_city_repair_conflict(spark):
    geo = spark.createDataFrame([("1", "x")], "zip string, city string")
    cust = spark.createDataFrame([("1", "a"), ("1", "b")], "czip string, ccity string")
    with pytest.raises(PySparkException):
        reconcile(geo, cust, "zip", "czip", "city", "ccity").collect()
    assert reconcile(geo, cust, "zip", "czip", "city", "ccity", on_conflict="min").first().city == "a"


def test_duplicate_keys_ignore_null(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert [tuple(r) for r in duplicate_keys(df, "k").collect()] == [("a", 2)]


def test_collapse_counters(spark):
    rows = [("o", "s", 10.0, "p")] * 3 + [("o", "s", 11.0, "p")] + [("o", "s", 10.0, None)] * 2
    df = spark.createDataFrame(rows, "order_id string, seller_id string, price double, product_id string")
    out = collapse(df, ["order_id", "seller_id", "price", "product_id"], "product_id", "n")
    assert sorted(r.n for r in out.collect()) == [0, 1, 3]


def test_window_audits_split_null_and_value_groups(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4)], "k string, v int")
    assert sorted((r.k, r.rn) for r in duplicate_rows(df, ["k"]).collect()
                  if r.k is not None) == [("a", 2)]
    assert duplicate_rows(df, ["k"]).count() == 2
    kept = dedupe(df, ["k"]).collect()
    assert sorted((r.k is None, r.k) for r in kept) == [(False, "a"), (True, None)]


def test_first_n_deletes(spark):
    df = spark.createDataFrame([(None,), ("a",), ("b",), ("c",)], "k string")
    order = [F.col("k").asc_nulls_first()]
    assert sorted(r.k for r in delete_first_n(df, order, 2, "k").collect()) == ["b", "c"]
    assert delete_first_n(df, order, 9, "k").count() == 0


def test_calendar_first_row(spark):
    cal = wh.dim_date(spark)
    assert cal.count() == 1096
    first = cal.orderBy("date_key").first()
    assert tuple(first) == (20160101, dt.date(2016, 1, 1), 2016, 1, 1, 1, 6, "Friday", "January")


def _order_world(spark, status="delivered", reviews=2):
    """One order with two payments, three item lines and the given number of reviews."""
    from martforge.plans.cleaning import clean_orders, clean_payments
    orders = clean_orders(spark.createDataFrame(
        [("o1", "c1", status, TS, TS, TS, TS, TS)], RAW_SCHEMAS["shop_orders"]))
    payments = clean_payments(spark.createDataFrame(
        [("o1", 1, "credit_card", 1, None), ("o1", 2, "debit_card", 1, None)],
        RAW_SCHEMAS["shop_payments"]))
    items = spark.createDataFrame(
        [("o1", "s1", TS, None, None, f"p{i}", 1) for i in range(3)],
        "order_id string, seller_id string, shipping_limit_date timestamp_ntz, price decimal(12,2), "
        "freight_value decimal(12,2), product_id string, product_counter bigint")
    sellers = spark.createDataFrame([("s1", "1")], "seller_id string, seller_zip_code_prefix string")
    products = spark.createDataFrame([(f"p{i}",) for i in range(3)], "product_id string")
    review_rows = [(f"r{i}", "o1", 5, None, None, "2017-05-02 00:00:00", "2017-05-03 10:00:00")
                   for i in range(reviews)]
    reviews_df = spark.createDataFrame(review_rows, RAW_SCHEMAS["shop_reviews"])
    dim = wh.dim_orders(orders, payments, reviews_df, status_lookup(spark), payment_type_lookup(spark))
    fact = wh.fact_sales(orders, payments, items, sellers, products, reviews_df)
    return dim, fact


def test_grain_of_order_dimension_and_fact(spark):
    dim, fact = _order_world(spark)
    assert dim.count() == 4 and fact.count() == 12
    assert {r.payment_type for r in dim.collect()} == {"credit_card", "debt_card"}


def test_order_without_review_is_absent(spark):
    dim, fact = _order_world(spark, reviews=0)
    assert dim.count() == 0 and fact.count() == 0


def test_not_defined_status_only_in_fact(spark):
    dim, fact = _order_world(spark, status="not_defined")
    assert dim.count() == 0 and fact.count() == 12


def test_cancellation_counts_each_order_once_per_seller_and_code(spark, tmp_path, odd_dir):
    """Made-up orders: o1 listed under two codes, o2 with several items, o3 of an unknown status, o9 unknown."""
    from martforge.jobs.reports import seller_cancellation_rate
    orders = spark.read.parquet(f"{odd_dir}/shop_orders.parquet").limit(1)
    items = spark.read.parquet(f"{odd_dir}/shop_order_items.parquet").limit(1)
    listed = spark.createDataFrame([("o1", "canceled"), ("o1", "created"), ('"o2"', "created"), ("o2", "created"), ("o3", "lost")],
                                   "order_id string, order_status string")
    sold = spark.createDataFrame([("o1", "s"), ("o2", "s"), ("o2", "s"), ("o3", "s"), ("o3", "t"), ("o9", "t")], "order_id string, seller_id string")
    for name, rows, whole in (("shop_orders", listed, orders), ("shop_order_items", sold, items)):
        rows.join(whole.drop(*rows.columns)).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = {(r.seller_id, r.order_status_id): (r.orders, r.seller_orders, round(r.cancellation_rate, 3))
             for r in seller_cancellation_rate(spark, str(tmp_path)).collect()}
    created, canceled, unknown = 1, 3, None
    assert found == {("s", created): (2, 3, 0.333), ("s", canceled): (1, 3, 0.333), ("s", unknown): (1, 3, 0.333),
                     ("t", unknown): (1, 1, 0.0)}
