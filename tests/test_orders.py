"""Records, payments and predictions of orders: laws on the sample tables, and results worked out by hand over made-up rows."""

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martforge.functions.names import plain_name
from martforge.jobs import orders, places, reports
from martforge.jobs.common import cleaned, raw
from martforge.plans.deliveries import predicted_days
from martforge.sources.schemas import RAW_SCHEMAS
from martforge.sources.store import TableStore

NOON = dt.datetime(2017, 6, 1, 12, 0, 0, 123456)
STRANGE = 'line\nbreak, "quote", \\ and 😀'


def item(order_id, product, price, seller="s1", number=1):
    return (order_id, number, product, seller, NOON, price and Decimal(price), Decimal("0.00"))


def payment(order_id, number, value, kind="voucher"):
    return (order_id, number, kind, 1, value and Decimal(value))


# o1 is delivered twice, once with a quoted ID; o2 has no items, o3 only free ones, o4 nothing but itself
ROWS = {
    "shop_orders": [(o, "c1", "invoiced", NOON, None, None, None, NOON) for o in ("o1", '"o1"', "o2", "o3", "o4")],
    "shop_order_items": [item("o1", "b", "1.00"), item("o1", "a", "1.00", number=2), item("o1", None, "1.00", number=3),
                         item("o1", None, "1.00", number=3), item("o3", "a", "0.00"), item("o3", "b", None), item("o9", "a", "1.00")],
    "shop_payments": [payment("o1", 2, "1.00"), payment("o1", 1, "0.01"), payment("o1", 3, "0.02", "boleto"), payment("o1", 3, "0.02", "boleto"),
                      payment("o2", 1, "5.00"), payment("o3", 1, "0.03"), payment("o3", 2, None, "unheard of")],
    "shop_reviews": [("r1", "o1", 1, "Não", STRANGE, "2017-05-01 00:00:00", "2017-05-02 10:00:00"),
                     ("r1", "o1", 1, "Não", STRANGE, "2017-05-01 00:00:00", "2017-05-02 10:00:00"),
                     ("r2", "o2", 5, None, "não NÃO nao break2break", "2017-05-01 00:00:00", "2017-05-02 10:00:00"),
                     ("r3", "o2", 2, "", "123", None, None), ("r4", "o2", None, "bad", "bad", None, None)],
    "shop_customers": [("c1", "p1", "1", "São  Paulo ", "SP"), ("c2", "p2", "1", "sao paulo", "SP"), ("c3", "p3", "1", "sao paula", "SP"),
                       ("c4", "p4", "1", "sao pauli", "SP"), ("c5", "p5", "2", "sao pauls", "SP"), ("c6", "p6", "2", None, "SP")],
    "shop_sellers": [("s1", "3", "sao paolis", "SP"), ("s1", "1", "sao paulis", "SP")],
    "shop_geolocation": [("3", 0.0, 0.0, "sao paulis", "SP")],
}


def write(spark, folder, rows):
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("orders"), ROWS)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("no-orders"), {})


def test_records_list_everything_once(spark, small, tmp_path):
    found = {r.order_id: r for r in orders.order_documents(spark, small, str(tmp_path)).collect()}
    assert sorted(found) == ["o1", "o2", "o3", "o4"]
    first = found["o1"]
    assert first.order_purchase_timestamp == NOON
    assert [i.product_id for i in first["items"]] == [None, "a", "b"]
    assert [i.product_counter for i in first["items"]] == [0, 1, 1]
    assert [(p.payment_sequential, p.payment_value) for p in first.payments] == [(1, Decimal("0.01")), (2, Decimal("1.00")), (3, Decimal("0.02"))]
    assert [r.review_comment_message for r in first.reviews] == [STRANGE]
    assert (found["o4"]["items"], found["o4"].payments, found["o4"].reviews) == ([], [], [])


def test_records_are_lines_of_json(spark, small, tmp_path):
    orders.order_documents(spark, small, str(tmp_path))
    lines = [json.loads(line) for file in Path(tmp_path).rglob("part-*.json") for line in file.read_text().split("\n") if line]
    assert len(lines) == 4
    assert {r["order_id"]: r["reviews"] for r in lines}["o1"][0]["review_comment_message"] == STRANGE


def test_records_hold_the_cleaned_rows(spark, odd_dir, tmp_path):
    clean = cleaned(spark, odd_dir)
    records = orders.order_documents(spark, odd_dir, str(tmp_path))
    assert records.drop("items", "payments", "reviews").exceptAll(clean["orders"].distinct().select(*records.columns[:8])).isEmpty()
    assert records.count() == clean["orders"].distinct().count()
    for name in ("items", "payments", "reviews"):
        listed = records.select("order_id", F.inline(name)).distinct()
        known = clean[name].join(clean["orders"].select("order_id").distinct(), "order_id", "left_semi").distinct()
        assert listed.count() == known.count() and listed.exceptAll(known.select(*listed.columns)).isEmpty()


def test_cents_left_over_go_to_the_first_of_equal_products(spark, small):
    found = {tuple(r)[:4]: str(r.paid_amount) for r in orders.allocate_payments(spark, small).collect()}
    assert found == {
        ("o1", 2, "s1", None): "0.34", ("o1", 2, "s1", "a"): "0.34", ("o1", 2, "s1", "b"): "0.33",
        ("o1", 3, "s1", None): "0.01", ("o1", 3, "s1", "a"): "0.01", ("o1", 3, "s1", "b"): "0.00",
        ("o2", 2, None, None): "5.00", ("o3", 2, "s1", "a"): "0.02", ("o3", 2, "s1", "b"): "0.01",
        ("o3", None, "s1", "a"): "0.00", ("o3", None, "s1", "b"): "0.00"}


def test_words_of_bad_reviews(spark, small):
    """Two reviews have words and one of them is bad; the third has only digits."""
    found = {r.word: (r.bad_reviews, r.reviews, r.lift) for r in reports.complaint_words(spark, small).collect()}
    assert found == {"não": (1, 2, 1.0), "line": (1, 1, 2.0), "break": (1, 2, 1.0), "quote": (1, 1, 2.0), "and": (1, 1, 2.0)}


def test_one_name_per_city(spark, small, tmp_path):
    """'sao pauls' shares a zip with no name one letter away from it. 'sao paulis' is reached through 'sao pauli', and with as
    many rows as 'sao paulo' it comes first."""
    found = dict(places.unify_city_names(spark, small, str(tmp_path)).collect())
    one = {"São  Paulo ", "sao paulo", "sao paula", "sao pauli", "sao paulis", "sao paolis"}
    assert found == {**dict.fromkeys(one, "sao paulis"), "sao pauls": "sao pauls"}
    written = TableStore(spark, "shop_places", str(tmp_path)).read("customers")
    assert {r.customer_id: r.customer_city for r in written.collect()} == {
        c[0]: found.get(c[3]) for c in ROWS["shop_customers"]}


@pytest.mark.parametrize("name, plain", [("ÁÉ\t\n ç ", "ae c"), ("é", "e"), ("İzmir", "izmir"), (None, ""), ("Łódź", "łodz")])
def test_plain_names(spark, name, plain):
    assert spark.createDataFrame([(name,)], "name string").select(plain_name("name")).first()[0] == plain


def test_predictions_err_little_more_than_the_mean(spark, sf001):
    rows = orders.predict_delivery_days(spark, sf001)
    bought = cleaned(spark, sf001)["orders"].groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("at"))
    assert rows.count() == rows.select("order_id").distinct().count() == bought.where(F.col("at") >= F.lit(orders.PREDICT_FROM)).count()
    assert rows.where("predicted_days IS NULL OR isnan(predicted_days) OR predicted_days < 0").isEmpty()
    known = (raw(spark, sf001, "shop_orders").where(F.col("order_delivered_customer_date") < F.lit(orders.PREDICT_FROM))
             .agg(F.avg(F.date_diff("order_delivered_customer_date", "order_purchase_timestamp"))).first()[0])
    error, usual = rows.agg(F.sum(F.pow(F.col("predicted_days") - F.col("actual_days"), F.lit(2))),
                            F.sum(F.pow(F.lit(known) - F.col("actual_days"), F.lit(2)))).first()
    assert error <= 1.05 * usual


def test_what_happens_later_changes_no_prediction(spark, sf0001):
    clean, start = cleaned(spark, sf0001), F.lit(orders.PREDICT_FROM)
    others = clean["items"], raw(spark, sf0001, "shop_customers"), raw(spark, sf0001, "shop_sellers"), orders.PREDICT_FROM
    arrived = F.col("order_delivered_customer_date")
    later = clean["orders"].withColumns({
        "order_delivered_customer_date": F.when(arrived >= start, arrived + F.expr("INTERVAL 90 DAYS")).otherwise(arrived),
        "order_approved_at": F.lit(None).cast("timestamp_ntz"), "order_status_id": F.lit(1)})
    before, after = [dict(predicted_days(o, *others).select("order_id", "predicted_days").collect()) for o in (clean["orders"], later)]
    assert before and before == after


def test_slow_routes_are_expected_to_be_slow(spark):
    """Made-up orders: 200 deliveries to A take 4 days and 200 to B take 20."""
    day = lambda at, n: at + dt.timedelta(days=n)
    start, bought = dt.date(2018, 1, 1), dt.datetime(2017, 1, 1)
    rows = [(f"{state}{i}", state, bought, day(bought, days), day(bought, 30)) for state, days in (("A", 4), ("B", 20)) for i in range(200)]
    rows += [(f"new {c}", c, dt.datetime(2018, 1, 2), None, dt.datetime(2018, 1, 12)) for c in "ABC"]
    made = spark.createDataFrame(rows, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, "
                                       "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    items = spark.createDataFrame([], "order_id string, seller_id string, freight_value decimal(12,2)")
    customers = spark.createDataFrame([("A", "A"), ("B", "B")], "customer_id string, customer_state string")
    sellers = spark.createDataFrame([], "seller_id string, seller_state string")
    found = {r.order_id: r for r in predicted_days(made, items, customers, sellers, start).collect()}
    assert found["new A"].predicted_days < 6 and found["new B"].predicted_days > 18 and found["new C"].predicted_days == 12
    assert {(r.promised_days, r.actual_days) for r in found.values()} == {(10, None)}


def test_empty_tables(spark, empty, tmp_path):
    for job in (orders.order_documents, orders.allocate_payments, orders.predict_delivery_days, reports.complaint_words, places.unify_city_names):
        assert job(spark, empty).isEmpty()
