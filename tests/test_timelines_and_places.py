"""Expected results over time and by place, worked out by hand over a few made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from martforge.jobs import cleaning, places, refresh, timelines
from martforge.jobs.common import operational_store, warehouse_store
from martforge.operators.medians import group_medians
from martforge.operators.nearest import nearest
from martforge.operators.spelling import one_edit_apart
from martforge.sources.schemas import RAW_SCHEMAS
from martforge.sources.store import TableStore


def day(month, number, hour=12):
    return dt.datetime(2017, month, number, hour)


def order(order_id, customer, bought, arrived=None, status="invoiced"):
    return (order_id, customer, status, bought, None, None, arrived, bought)


def item(order_id, seller, price="5.00", freight="1.00", number=1):
    return (order_id, number, "a", seller, day(6, 1), Decimal(price), Decimal(freight))


def review(review_id, order_id, created="2017-05-01 00:00:00"):
    return (review_id, order_id, 5, None, None, created, "2017-05-02 10:00:00")


# p1 moves from zip 1 to 2 between o1 and o2; o1 is delivered twice, once with a quoted ID; o4 is canceled
ROWS = {
    "shop_orders": [order("o1", "c1", day(1, 1), day(1, 3)), order('"o1"', "c1", day(1, 1), day(1, 3)),
                    order("o2", "c2", day(1, 31), day(2, 5)), order("o3", "c3", day(3, 2, 13)), order("o4", "c3", day(3, 3), status="canceled"),
                    order("o5", "c3", day(3, 4), status="delivered")],
    "shop_customers": [("c1", "p1", "1", "sao paulo", "SP"), ("c2", "p1", "2", "sao paula", "SP"), ("c3", "p2", "2", "são paulo", "SP")],
    "shop_order_items": [item("o1", "s1"), item("o1", "s1", number=2), item("o2", "s1"), item("o3", "s1"), item("o3", "s2", freight="3.00")],
    "shop_sellers": [("s1", "1", "sao paulo", "SP"), ("s2", "3", "ssao paulo", "SP")],
    "shop_geolocation": [("1", 0.0, 0.0, "a", "SP"), ("1", 0.0, 2.0, "b", "SP"), ("1", 80.0, 1.0, "", "SP"), ("2", 0.0, 3.0, "sao paulo", "SP")],
    "shop_products": [("a", "toys", *[1] * 7)],
    "shop_reviews": [review("r1", '"o1"'), review("r2", "o9"), review(" ", "o5", "x"), review("r3", None), review("r1", "o3")],
    "shop_payments": [("o1", 1, "voucher", 1, Decimal("10.00")), ("o3", 1, "boleto", 1, Decimal("14.00"))],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(ROWS.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or "*").collect()), key=str)


def test_sales_belong_to_the_address_at_purchase(spark, shop):
    assert rows(timelines.sales_by_address_at_purchase(spark, shop)) == [
        ("1", 1, 1, Decimal("10.00")), ("2", 3, 0, Decimal("15.00"))]


def test_undelivered_orders_count_while_they_are_watched(spark, shop):
    # o1 took 2 days, o2 5 days; o3 has been watched for one day, until o4 was bought
    assert rows(timelines.delivery_time_curve(spark, shop)) == [("SP", 2, 2, 1, 0.5), ("SP", 5, 1, 1, 0.0)]


def test_a_pause_is_longer_than_thirty_days(spark, shop):
    # 30 days to the hour lie between o1 and o2, an hour more between o2 and o3
    assert rows(timelines.seller_active_periods(spark, shop)) == [
        ("s1", 1, day(1, 1), day(1, 31), 2), ("s1", 2, day(3, 2, 13), day(3, 2, 13), 1), ("s2", 1, day(3, 2, 13), day(3, 2, 13), 1)]


def test_freight_by_distance(spark, shop):
    # the points are (0, 1) and (0, 3), which are 222 km apart; zip 3 has none; the item that was delivered twice counts twice
    assert rows(places.freight_by_distance(spark, shop)) == [(0, 1, 2.0, 2.0), (200, 2, 1.0, 5.0), (None, 1, 3.0, None)]


def test_misspelled_cities(spark, shop):
    assert rows(places.misspelled_cities(spark, shop)) == [
        ("", "a", 1, 1, 1), ("", "b", 1, 1, 1), ("a", "b", 1, 1, 1),
        ("sao paula", "sao paulo", 1, 3, 1), ("sao paulo", "ssao paulo", 3, 1, 0), ("sao paulo", "são paulo", 3, 1, 1)]


def test_rejected_rows_have_every_reason(spark, shop):
    found = rows(cleaning.quarantine_rejected_rows(spark, shop))
    assert found == sorted([
        ("orders", None, "o5", "delete_inconsistent_orders"), ("reviews", "r2", "o9", "delete_orphan_reviews"),
        ("reviews", "r3", None, "drop_missing_keys"), *[("reviews", " ", "o5", reason) for reason in (
            "drop_missing_keys", "purge_bad_creation_dates", "delete_orphan_reviews")]], key=str)
    assert "review_score" in operational_store(spark).read("rejected_rows").columns


def test_forecast_ignores_later_sales(spark, tmp_path):
    monday = dt.datetime(2018, 6, 11)
    def predicted(later):
        folder = str(tmp_path / str(later))
        sold = [(f"o{i}", monday - dt.timedelta(weeks=i), "a" if i % 2 else "b") for i in range(8)] + [("x", monday + dt.timedelta(weeks=2), "a")] * later
        data = {"shop_orders": [order(o, "c", t) for o, t, _ in sold],
                "shop_order_items": [(o, n, p, "s", t, Decimal(1), Decimal(1)) for o, t, p in sold for n in (1, 2)],
                "shop_products": [("a", "toys", *[1] * 7), ("b", None, *[1] * 7), ("c", "unsold", *[1] * 7)]}
        for name, schema in RAW_SCHEMAS.items():
            spark.createDataFrame(data.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        return timelines.forecast_category_sales(spark, folder).collect()

    without, with_later = predicted(0), predicted(1)
    chances = lambda found: sorted((str(r[0]), r[1], r[2]) for r in found)
    assert chances(without) == chances(with_later) and {r.predicted_units for r in without} == {1.0} and len(without) == 16
    assert [(r[0], r[1], r[3]) for r in with_later if r.actual_units] == [("toys", dt.date(2018, 6, 25), 2)]


def test_stopped_load_goes_on_and_repeats_nothing(spark, shop, tmp_path, monkeypatch):
    root, table = str(tmp_path), lambda name: spark.read.parquet(f"{shop}/{name}.parquet")
    late = "replace(order_id, '\"', '') = 'o3'"
    later = {name: table(name).where(late) for name in ("shop_orders", "shop_order_items", "shop_payments", "shop_reviews")}
    first = {name: table(name).where(f"NOT coalesce({late}, false)") if name in later else table(name) for name in RAW_SCHEMAS}
    refresh.load_extract(spark, first, "first", root)
    append = TableStore.append

    def stop_at_the_fact(store, df, name, **kwargs):
        if name == "fact_sales":
            raise RuntimeError("stopped")
        return append(store, df, name, **kwargs)

    monkeypatch.setattr(TableStore, "append", stop_at_the_fact)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.load_extract(spark, later, "later", root)
    monkeypatch.setattr(TableStore, "append", append)
    for _ in range(2):
        refresh.load_extract(spark, later, "later", root)
    assert rows(refresh.load_report(spark, "later", root)) == [("items", 2, 2, 4), ("orders", 4, 1, 5), ("payments", 1, 1, 2)]
    # the review of o3 has an ID that came first with o1, so o3 gets no rows of its own
    assert rows(operational_store(spark, root).read("reviews"), "review_id", "order_id") == [("r1", "o1")]
    assert rows(warehouse_store(spark, root).read("fact_sales"), "order_key") == [("o1",), ("o1",)]


def test_medians_of_one_large_group(spark):
    values = [(k, float(v)) for k, vs in {"big": [*range(999, 0, -1), 5, 5, 5], "two": [1, 4], None: [7]}.items() for v in vs] + [("none", None)]
    found = group_medians(spark.createDataFrame(values, "k string, v double").repartition(5), "k", ["v"])
    assert rows(found) == [("big", 498.5), ("two", 2.5), (None, 7.0)]


def test_nearest_across_the_date_line_and_far_away(spark):
    points = spark.createDataFrame([("a", 0.0, 179.9), ("b", 0.0, -179.0), ("c", 60.0, 20.0), ("d", 0.0, 179.9)], "p string, lat double, lng double")
    queries = spark.createDataFrame([("q", 0.0, -179.9), ("pole", 90.0, 0.0)], "q string, lat double, lng double")
    assert rows(nearest(queries, points, "q", "p", 2), "q", "rank", "p") == [("pole", 1, "c"), ("pole", 2, "a"), ("q", 1, "a"), ("q", 2, "d")]
    assert nearest(queries, points, "q", "p", 9).count() == 8


def test_swapped_neighbours_are_two_edits(spark):
    names = spark.createDataFrame([(n,) for n in ("ab", "ba", "abb", "b", "é", None, "ab")], "n string")
    assert rows(one_edit_apart(names, "n")) == [("ab", "abb"), ("ab", "b"), ("b", "ba"), ("b", "é")]
