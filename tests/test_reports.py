"""Expected results of the reports, worked out by hand over a few made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from martforge.jobs import cleaning, reports, warehouse
from martforge.sources.schemas import RAW_SCHEMAS


def day(month, number):
    return dt.datetime(2017, month, number, 12)


def item(order_id, number, product, seller, limit, price, freight):
    return (order_id, number, product, seller, limit, Decimal(price), Decimal(freight))


# o1 comes two days late and o2 six days early; o4 is called delivered but has no delivery date, so
# cleaning deletes it; o5 has an unknown status; x9, ghost, s3 and r5's order are in no other table;
# r3 is delivered twice, and r4 has no usable date; c3's and s2's zips have no place, and c4 has no zip
ROWS = {
    "shop_orders": [("o1", "c1", "delivered", day(2, 1), None, day(2, 3), day(2, 10), day(2, 8)),
                    ("o2", "c1", "delivered", day(2, 6), None, day(2, 7), day(2, 9), day(2, 15)),
                    ("o3", "c2", "canceled", day(3, 1), None, None, None, day(3, 9)),
                    ("o4", "c3", "delivered", day(3, 2), None, day(3, 3), None, day(3, 9)),
                    ("o5", "c2", "mystery", day(3, 2), None, None, None, day(3, 9))],
    "shop_order_items": [item("o1", 1, "ball", "s1", day(2, 2), "10.00", "1.00"), item("o1", 2, "ball", "s1", day(2, 2), "10.00", "1.00"),
                         item("o2", 1, "book", "s1", day(2, 8), "5.00", "2.00"), item("o2", 2, "ball", "s2", day(2, 6), "20.00", "3.00"),
                         item("o3", 1, "book", "s2", day(3, 3), "5.00", "1.00"), item("o4", 1, "ball", "s2", day(3, 3), "7.00", "1.00"),
                         item("x9", 1, "ghost", "s3", day(3, 3), "1.00", "1.00")],
    "shop_payments": [("o1", 1, "credit_card", 1, Decimal("22.00")), ("o2", 1, "boleto", 1, Decimal("20.00")),
                      ("o2", 1, "voucher", 1, Decimal("10.00")), ("o3", 1, "credit_card", 2, Decimal("6.00")),
                      ("x9", 1, "boleto", 1, Decimal("2.00"))],
    "shop_reviews": [(review, order, score, None, None, created, "2017-03-12 10:00:00") for review, order, score, created in (
        ("r1", "o1", 5, "2017-02-11 00:00:00"), ("r2", "o1", 2, "2017-02-11 00:00:00"), ("r3", "o2", 4, "2017-02-11 00:00:00"),
        ("r3", "o2", 4, "2017-02-11 00:00:00"), ("r4", "o3", 1, "xx"), ("r5", "x8", 1, "2017-02-11 00:00:00"))],
    "shop_customers": [("c1", "p1", "10000", "alfa", "SP"), ("c2", "p2", "20000", "gama", "RJ"), ("c3", "p3", "30000", "delta", "MG"),
                       ("c4", "p4", None, "gama", "RJ")],
    "shop_sellers": [("s1", "10000", "alfa", "SP"), ("s2", "40000", "omega", "BA")],
    "shop_geolocation": [("10000", 1.0, 1.0, "alfa", "SP"), ("10000", 1.0, 2.0, "beta", "SP"), ("20000", 2.0, 2.0, "gama", "RJ")],
    "shop_products": [("ball", "brinquedos", *[1] * 7), ("book", "livros", *[1] * 7), ("odd", None, *[1] * 7)],
    "shop_category_translation": [("brinquedos", "toys")],
}


def money(*amounts):
    return tuple(map(Decimal, amounts))


EXPECTED = {
    reports.sales_by_customer_state: [("RJ", 2, *money("6.00")), ("SP", 2, *money("52.00"))],
    reports.seller_item_summary: [("s1", 3, 2, 2, *money("25.00", "4.00")), ("s2", 3, 3, 3, *money("32.00", "5.00")),
                                  ("s3", 1, 1, 1, *money("1.00", "1.00"))],
    reports.category_sales_translated: [("brinquedos", "toys", 4, *money("47.00")), ("livros", None, 2, *money("10.00"))],
    reports.delivery_delay_by_state: [("SP", 2, 1, -2.0)],
    reports.review_score_by_seller: [("s1", 3, 11 / 3), ("s2", 1, 4.0)],
    reports.purchases_by_weekday: [(2, "Monday", 1), (4, "Wednesday", 2), (5, "Thursday", 1)],
    reports.order_status_summary: [(3, "canceled", 1, 1), (7, "delivered", 2, 2), (None, None, 1, 1)],
    reports.zip_city_conflicts: [("10000", 2, 2, "alfa", "beta")],
    reports.customer_zip_coverage: [("MG", 1, 1, 1), ("RJ", 2, 1, 0), ("SP", 1, 0, 0)],
    # child rows, rows without a key, rows and keys without a parent
    reports.referential_integrity_report: [
        ("shop_customers.customer_zip_code_prefix->shop_geolocation.geolocation_zip_code_prefix", 4, 1, 1, 1),
        ("shop_order_items.order_id->shop_orders.order_id", 7, 0, 1, 1),
        ("shop_order_items.product_id->shop_products.product_id", 7, 0, 1, 1),
        ("shop_order_items.seller_id->shop_sellers.seller_id", 7, 0, 1, 1),
        ("shop_orders.customer_id->shop_customers.customer_id", 5, 0, 0, 0),
        ("shop_payments.order_id->shop_orders.order_id", 5, 0, 1, 1),
        ("shop_products.product_category_name->shop_category_translation.product_category_name", 3, 1, 1, 1),
        ("shop_reviews.order_id->shop_orders.order_id", 6, 0, 1, 1),
        ("shop_sellers.seller_zip_code_prefix->shop_geolocation.geolocation_zip_code_prefix", 2, 0, 1, 1)],
    # rows, distinct rows, rows without a key, distinct and repeated keys
    reports.key_uniqueness_report: [
        ("shop_category_translation", "product_category_name", 1, 1, 0, 1, 0), ("shop_customers", "customer_id", 4, 4, 0, 4, 0),
        ("shop_geolocation", "geolocation_zip_code_prefix", 3, 3, 0, 2, 1), ("shop_order_items", "order_id,order_item_id", 7, 7, 0, 7, 0),
        ("shop_orders", "order_id", 5, 5, 0, 5, 0), ("shop_payments", "order_id,payment_sequential", 5, 5, 0, 4, 1),
        ("shop_products", "product_id", 3, 3, 0, 3, 0), ("shop_reviews", "review_id", 6, 5, 0, 5, 1), ("shop_sellers", "seller_id", 2, 2, 0, 2, 0)],
    # s1 hands o1 over a day late and o2 a day early; s2 hands o2 over a day late
    reports.seller_delivery_performance: [("s1", 2, 1, 1, 0.0), ("s2", 1, 1, 0, 1.0)],
    reports.category_monthly_sales: [("brinquedos", "2017-02", 3, *money("40.00"), 2), ("livros", "2017-02", 1, *money("5.00"), 1),
                                     ("livros", "2017-03", 1, *money("5.00"), 1)],
    reports.seller_review_trend: [("s1", "2017-02", 3, 11 / 3), ("s2", "2017-02", 1, 4.0)],
    reports.freight_share_by_state: [("RJ", *money("5.00", "1.00"), 0.2), ("SP", *money("45.00", "7.00"), 7 / 45)],
    cleaning.lookup_tables: [
        *[("order_status_types", i, name, {"canceled": 1, "delivered": 2}.get(name, 0)) for i, name in enumerate(
            ("created", "shipped", "canceled", "approved", "processing", "unavailable", "delivered", "invoiced"), 1)],
        ("payment_types", 1, "credit_card", 2), ("payment_types", 2, "voucher", 1), ("payment_types", 3, "boleto", 2),
        ("payment_types", 4, "debt_card", 0), ("payment_types", 5, "not_defined", 0)],
    reports.cleaning_loss_report: [
        ("geolocation", "backfill_locations", 1, 3, 5), ("geolocation", "backfill_zip_keys", 4, 4, 4),
        ("geolocation", "dedupe_geolocation", 3, 5, 4), ("geolocation", "repair_city_names_min", 2, 5, 5),
        ("items", "collapse_items", 1, 7, 6), ("orders", "delete_inconsistent_orders", 1, 5, 4),
        ("reviews", "dedupe_reviews", 1, 6, 5), ("reviews", "delete_orphan_reviews", 5, 4, 3),
        ("reviews", "drop_missing_keys", 2, 5, 5), ("reviews", "purge_bad_answer_timestamps", 4, 4, 4),
        ("reviews", "purge_bad_creation_dates", 3, 5, 4), ("translation", "backfill_categories", 1, 1, 2)],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(ROWS[name], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report(spark, shop, report):
    found = sorted((tuple(r) for r in report(spark, shop).collect()), key=str)
    expected = sorted(EXPECTED[report], key=str)
    assert len(found) == len(expected)
    for row, other in zip(found, expected):
        assert row == pytest.approx(other) if any(isinstance(v, float) for v in other) and None not in other else row == other


def test_calendar_covers_the_years_of_the_purchases(spark, shop):
    days = sorted(tuple(r) for r in warehouse.dim_date(spark, shop).collect())
    assert len(days) == 365
    assert days[0] == (20170101, dt.date(2017, 1, 1), 2017, 1, 1, 1, 1, "Sunday", "January")
    assert days[-1] == (20171231, dt.date(2017, 12, 31), 2017, 4, 12, 31, 1, "Sunday", "December")
