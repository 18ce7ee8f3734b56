"""Operators on small frames made up for these tests, including NULLs, blanks and copies."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martforge.functions.dates import (ANSWER_TIME_JUNK, CREATION_DATE_JUNK, date_series,
                                       matches_any, parse_datetime_text, with_calendar)
from martforge.functions.ids import strip_quotes
from martforge.functions.labels import PAYMENT_CODES, STATUS_CODES, encode_expr
from martforge.operators.audits import duplicate_keys, duplicate_rows, multi_valued, outside_domain, sorted_keys
from martforge.operators.grouping import collapse, dedupe, delete_first_n, number_rows, ordered_positions
from martforge.operators.membership import (backfill_rows, delete_orphans, mark_members, matching,
                                            orphans, reconcile)
from martforge.operators.rows import delete_where, distinct_values, drop_missing
from martforge.operators.sketches import distinct_estimate, heavy_hitters
from martforge.sources.tables import append, drop_columns, empty_like, lookup_table, rename


def rows(df, order=None):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_strip_quotes_keeps_spaces_and_nulls(spark):
    df = spark.createDataFrame([('"a1"',), ('a"2',), ('""',), (' b ',), (None,)], "id string")
    out = [r.id for r in strip_quotes(df, ["id"]).collect()]
    assert out == ["a1", "a2", "", " b ", None]
    twice = strip_quotes(strip_quotes(df, ["id"]), ["id"])
    assert [r.id for r in twice.collect()] == out


def test_encode_matches_lowercase_trailing_spaces_only(spark):
    df = spark.createDataFrame([("Delivered  ",), (" delivered",), ("SHIPPED",), ("lost",),
                                (None,), ("not_defined",)], "s string")
    out = [r.c for r in df.select(encode_expr("s", STATUS_CODES).alias("c")).collect()]
    assert out == [7, None, 2, None, None, 9]
    pay = spark.createDataFrame([("debit_card",), ("credit card",), ("Boleto ",)], "p string")
    assert [r.c for r in pay.select(encode_expr("p", PAYMENT_CODES).alias("c")).collect()] == [4, None, 3]


def test_delete_where_keeps_rows_where_condition_is_null(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id int, bad boolean")
    assert [r.id for r in delete_where(df, F.col("bad")).collect()] == [2, 3]


def test_drop_missing_treats_only_spaces_as_blank(spark):
    df = spark.createDataFrame([("r1", "o1"), (None, "o2"), ("", "o3"), ("   ", "o4"),
                                ("\t", "o5"), ("r6", " ")], "review_id string, order_id string")
    assert [r.review_id for r in drop_missing(df, ["review_id", "order_id"]).collect()] == ["r1", "\t"]


@pytest.mark.parametrize("text,junk", [
    ("2018-01-01 00:00:00", False), ("", True), ("   ", True), ("2018-0x-01 00:00:00", True),
    ("abc", True), ('"2018-01-01 00:00:00', True), (" 2018-01-01 00:00:00", True),
    ("02/01/2018 00:00", True), ("2018-01-01 00:00:01", True), ("2018-13-45 00:00:00", False),
    ("2018-01-01 00:00:00\n", True), (None, None)])
def test_creation_date_junk_tests(spark, text, junk):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(matches_any("t", CREATION_DATE_JUNK).alias("j")).first().j == junk


@pytest.mark.parametrize("text,junk", [
    ("2018-01-01 10:11:12", False), ("01x9", False), ("2018-01-18Z", True), (",2018", True),
    ("", True), ("a", True), ("2018-01-01T10:00:00Z", True), (None, None)])
def test_answer_time_junk_tests(spark, text, junk):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(matches_any("t", ANSWER_TIME_JUNK).alias("j")).first().j == junk


@pytest.mark.parametrize("text,expected", [
    ("2018-01-02 03:04:05", dt.datetime(2018, 1, 2, 3, 4, 5)), ("2018-02-30 00:00:00", None),
    ("2018-13-45 00:00:00", None), ("2018-01-02 24:00:00", None), ("2018-01-02 23:59:60", None),
    (" 2018-01-02 03:04:05", None), ("2018-01-02T03:04:05Z", None), ("02/01/2018 03:04", None),
    ("", None), (None, None), ("2016-02-29 12:00:00", dt.datetime(2016, 2, 29, 12))])
def test_parse_datetime_text_is_strict(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_datetime_text("t").alias("ts")).first().ts == expected


def test_date_series_and_calendar(spark):
    days = date_series(spark, "2024-01-06", "2024-01-08")
    cal = with_calendar(days, "date_full").collect()
    assert [r.iso_date for r in cal] == ["2024-01-06", "2024-01-07", "2024-01-08"]
    assert [r.day_of_week for r in cal] == [7, 1, 2]
    assert [r.day_name for r in cal] == ["Saturday", "Sunday", "Monday"]
    assert cal[0].month_name == "January" and cal[0].quarter == 1
    assert date_series(spark, "2024-01-02", "2024-01-01").count() == 0


def test_collapse_counts_non_null_products(spark):
    df = spark.createDataFrame([("o1", "p1"), ("o1", "p1"), ("o1", None), ("o1", None), ("o2", "p2")],
                               "order_id string, product_id string")
    out = rows(collapse(df, ["order_id", "product_id"], "product_id", "n"))
    assert out == [("o1", "p1", 2), ("o1", None, 0), ("o2", "p2", 1)]


def test_dedupe_keeps_one_row_per_key_with_nulls_as_one_group(spark):
    df = spark.createDataFrame([("a", 2), ("a", 1), (None, 5), (None, None), ("", 3), (" ", 4)],
                               "k string, v int")
    out = rows(dedupe(df, ["k"]))
    assert out == [("", 3), (" ", 4), ("a", 1), (None, None)]
    assert rows(dedupe(dedupe(df, ["k"]), ["k"])) == out


def test_number_rows_splits_groups_across_partitions(spark):
    # one hot key spread over many input partitions, plus a NULL-key group
    hot = spark.range(0, 2000, numPartitions=16).select(F.lit("hot").alias("k"), F.col("id").alias("v"))
    other = spark.createDataFrame([("x", 1), ("x", 1), (None, 2), (None, 3)], "k string, v long")
    df = hot.unionByName(other)
    numbered = number_rows(df, ["k"], "rn")
    per_key = {r.k: sorted(x for x in r.rns) for r in
               numbered.groupBy("k").agg(F.collect_list("rn").alias("rns")).collect()}
    assert per_key["hot"] == list(range(1, 2001))
    assert per_key["x"] == [1, 2] and per_key[None] == [1, 2]
    dups = duplicate_rows(df, ["k"])
    assert dups.count() == 1999 + 1 + 1
    firsts = numbered.where("rn = 1").drop("rn")
    assert firsts.unionByName(dups.drop("rn")).exceptAll(df).count() == 0
    assert df.exceptAll(firsts.unionByName(dups.drop("rn"))).count() == 0


def test_ordered_positions_are_a_global_sort(spark):
    df = spark.createDataFrame([(k,) for k in ["b", None, "a", "c", "aa"]], "k string")
    out = ordered_positions(df, [F.col("k").asc_nulls_first()], partitions=3).orderBy("position").collect()
    assert [(r.position, r.k) for r in out] == [(1, None), (2, "a"), (3, "aa"), (4, "b"), (5, "c")]
    listed = sorted_keys(df, "k").orderBy("position").collect()
    assert listed[0].k is None and [r.position for r in listed] == [1, 2, 3, 4, 5]


def test_delete_first_n_removes_lowest_rows(spark):
    df = spark.createDataFrame([(None, "z"), ("r1", "b"), ("r2", "a"), ("r3", None), ("r4", "c")],
                               "review_id string, order_id string")
    first = delete_first_n(df, [F.col("review_id").asc_nulls_first()], 2, "review_id")
    assert rows(first) == [("r2", "a"), ("r3", None), ("r4", "c")]
    second = delete_first_n(first, [F.col("order_id").asc_nulls_first()], 2, "review_id")
    assert rows(second) == [("r4", "c")]
    assert delete_first_n(df, [F.col("review_id").asc_nulls_first()], 10, "review_id").count() == 0


@pytest.fixture()
def child(spark):
    return spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")


def test_not_in_with_plain_parent(spark, child):
    parent = spark.createDataFrame([("a",), ("c",)], "p string")
    assert rows(orphans(child, parent, "k", "p")) == [("b",)]
    assert rows(delete_orphans(child, parent, "k", "p")) == [("a",), ("a",), (None,)]
    assert rows(orphans(child, parent, "k", "p", null_aware=False)) == [("b",), (None,)]


def test_not_in_with_null_in_parent(spark, child):
    parent = spark.createDataFrame([("a",), (None,)], "p string")
    assert orphans(child, parent, "k", "p").count() == 0
    assert delete_orphans(child, parent, "k", "p").count() == 4


def test_not_in_with_empty_parent(spark, child):
    parent = spark.createDataFrame([], "p string")
    assert orphans(child, parent, "k", "p").count() == 4
    assert delete_orphans(child, parent, "k", "p").count() == 0


def test_mark_members_and_matching(spark, child):
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "p string")
    assert rows(mark_members(child, parent, "k", "p")) == [("a", True), ("a", True), ("b", False),
                                                           (None, False)]
    assert rows(matching(child, parent, "k", "p")) == [("a",), ("a",)]


def test_backfill_rows_maps_columns_and_respects_null_guard(spark):
    geo = spark.createDataFrame([("01000", "x")], "zip string, city string")
    cust = spark.createDataFrame([("01000", "a"), ("02000", "b"), ("02000", "b"), (None, "c")],
                                 "czip string, ccity string")
    out = backfill_rows(cust, geo, {"czip": "zip", "ccity": "city"}, "czip", "zip")
    assert rows(out) == [("02000", "b")]
    not_distinct = backfill_rows(cust, geo, {"czip": "zip"}, "czip", "zip", distinct=False)
    assert not_distinct.count() == 2
    geo_null = geo.unionByName(spark.createDataFrame([(None, "y")], "zip string, city string"))
    assert backfill_rows(cust, geo_null, {"czip": "zip"}, "czip", "zip").count() == 0


def test_reconcile_takes_unknown_spelling_and_fails_on_conflict(spark):
    geo = spark.createDataFrame([("1", "sao paulo"), ("1", "sp"), ("2", "rio"), ("3", "x")],
                                "zip string, city string")
    cust = spark.createDataFrame([("1", "são paulo"), ("2", "rio"), ("3", "y"), ("3", "z"), ("4", "w")],
                                 "czip string, ccity string")
    repaired = reconcile(geo, cust, "zip", "czip", "city", "ccity", on_conflict="min")
    assert rows(repaired) == [("1", "são paulo"), ("1", "são paulo"), ("2", "rio"), ("3", "y")]
    with pytest.raises(PySparkException):
        reconcile(geo, cust, "zip", "czip", "city", "ccity", on_conflict="error").collect()
    no_conflict = cust.where("ccity <> 'z'")
    assert rows(reconcile(geo, no_conflict, "zip", "czip", "city", "ccity")) == rows(
        reconcile(geo, no_conflict, "zip", "czip", "city", "ccity", on_conflict="min"))


def test_audits(spark):
    df = spark.createDataFrame([("o1", "p1", 1), ("o1", "p2", 12), ("o2", None, None), ("o2", None, 3),
                                (None, "p1", 2), (None, "p3", 2)], "o string, p string, code int")
    assert rows(duplicate_keys(df, "o")) == [("o1", 2), ("o2", 2)]
    assert rows(multi_valued(df, "o", "p")) == [("o1", 2), (None, 2)]
    assert [r.code for r in outside_domain(df, "code", range(1, 10)).collect()] == [12]
    assert outside_domain(df, "code", range(1, 10), include_null=True).count() == 2


def test_distinct_and_schema_helpers(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", "x")], "k string, v string")
    assert distinct_values(df, ["k", "v"]).count() == 2
    with pytest.raises(ValueError):
        rename(df, {"missing": "x"})
    with pytest.raises(ValueError):
        drop_columns(df, ["missing"])
    assert rename(df, {"v": "w"}).columns == ["k", "w"]
    assert empty_like(df).count() == 0 and empty_like(df).schema == df.schema
    extra = spark.createDataFrame([("c",)], "k string")
    assert rows(append(df, extra)) == [("a", None), ("a", None), ("b", "x"), ("c", None)]
    with pytest.raises(ValueError):
        lookup_table(spark, [(1, "a"), (1, "b")], "label")


def test_sketches_are_exact_for_small_groups_and_close_for_large(spark):
    small = spark.createDataFrame([("s", f"u{i % 40}") for i in range(300)], "g string, u string")
    big = spark.range(0, 200000).select(F.lit("b").alias("g"), (F.col("id") % 150000).cast("string").alias("u"))
    est = {r.g: r.n for r in small.unionByName(big).groupBy("g")
           .agg(distinct_estimate("u").alias("n")).collect()}
    assert est["s"] == 40
    few = spark.createDataFrame([("",), ("a",), ("b",), (None,), ("",)], "u string")
    assert few.agg(distinct_estimate("u")).first()[0] == 3
    assert abs(est["b"] - 150000) / 150000 < 0.05
    skewed = spark.range(0, 1000).select(F.when(F.col("id") < 400, "hot").otherwise(
        F.col("id").cast("string")).alias("k"))
    hh = {r.k: r.share for r in heavy_hitters(skewed, "k", 0.01).collect()}
    assert hh == {"hot": 0.4}
