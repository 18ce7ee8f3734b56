"""Expected results of buyer analyses, worked out by hand over a few made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from martforge.jobs import buyers, reports
from martforge.sources.schemas import RAW_SCHEMAS


def day(month, number):
    return dt.datetime(2017, month, number, 12)


def order(order_id, customer, at):
    return (order_id, customer, "invoiced", at, None, None, None, at)


def item(order_id, number, product, price, freight="1.00"):
    return (order_id, number, product, "s1", day(6, 1), price and Decimal(price), Decimal(freight))


# p1 buys in January (twice) and February from two addresses, p2 in February; the order o1 is
# delivered twice, once with a quoted ID, and o4 belongs to no known customer
ROWS = {
    "shop_orders": [order("o1", "c1", day(1, 31)), order('"o1"', "c1", day(1, 31)), order("o2", "c2", day(2, 1)),
                    order("o3", "c3", day(2, 9)), order("o4", "unknown", day(3, 1))],
    "shop_customers": [("c1", "p1", "10000", "x", "SP"), ("c1", "p1", "10000", "x", "SP"), ("c2", "p1", "20000", "y", "RJ"),
                       ("c3", "p2", "10000", "x", "SP")],
    "shop_order_items": [item("o1", 1, "a", "5.00"), item("o1", 2, "a", "5.00"), item("o1", 3, "b", "2.00"),
                         item("o2", 1, "a", None), item("o3", 1, "b", "2.00"), item("o3", 1, "b", "2.00")],
    "shop_payments": [("o1", 1, "voucher", 1, Decimal("15.00")), ("o3", 1, "boleto", 1, Decimal("3.00")),
                      ("o3", 1, "boleto", 1, Decimal("3.00")), ("o5", 1, "boleto", 1, None)],
    "shop_products": [("a", "toys", *[1] * 7), ("b", None, *[1] * 7)],
    "shop_sellers": [("s1", "10000", "x", "SP"), ("s1", "10000", "x", "SP")],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(ROWS.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_retention(spark, shop):
    assert rows(buyers.customer_retention(spark, shop), "*") == [
        ("2017-01", 0, 1, 1, 1.0), ("2017-01", 1, 1, 1, 1.0), ("2017-02", 0, 1, 1, 1.0)]


def test_segments(spark, shop):
    assert rows(buyers.customer_segments(spark, shop), "*") == [
        ("p1", 28, 2, Decimal("15.00"), 1, 3, 3), ("p2", 20, 1, Decimal("3.00"), 3, 1, 1)]


def test_address_history(spark, shop):
    assert rows(buyers.customer_address_history(spark, shop), "*") == [
        ("p1", 1, "10000", day(1, 31), day(2, 1)), ("p1", 2, "20000", day(2, 1), None), ("p2", 1, "10000", day(2, 9), None)]


def test_reconciliation_leaves_out_orders_that_agree(spark, shop):
    assert rows(buyers.payment_reconciliation(spark, shop), "*") == [
        ("o2", Decimal("1.00"), None, Decimal("-1.00"), 1), ("o5", None, Decimal("0.00"), Decimal("0.00"), 1)]


def test_products_bought_together(spark, shop):
    assert rows(buyers.products_bought_together(spark, shop), "*") == [("a", "b", 1, 2, 2, 0.75)]


def test_cube_keeps_missing_categories_apart_from_subtotals(spark, shop):
    cube = buyers.sales_cube(spark, shop).where("time_level = 'all' AND NOT by_state")
    columns = ("by_category", "product_category_name", "units", "goods_value", "orders")
    assert rows(cube, *columns) == [
        (False, None, 6, Decimal("16.00"), 3), (True, "toys", 3, Decimal("10.00"), 2), (True, None, 3, Decimal("6.00"), 2)]


def test_monthly_revenue_counts_each_order_once(spark, shop):
    assert rows(reports.monthly_order_revenue(spark, shop), "*") == [
        ("2017-01", 1, Decimal("15.00")), ("2017-02", 2, Decimal("6.00")), ("2017-03", 1, Decimal("0.00"))]


def test_repeat_buyers(spark, shop):
    assert rows(reports.repeat_buyers(spark, shop), "*") == [("p1", 2, 2)]


def test_payment_mix(spark, shop):
    mix = reports.payment_mix(spark, shop).drop("payment_type_id")
    assert rows(mix, "*") == [("boleto", 3, 2, Decimal("6.00"), 1.0), ("voucher", 1, 1, Decimal("15.00"), 1.0)]
