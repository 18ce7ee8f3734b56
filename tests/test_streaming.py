"""Streams over extract files that arrive in several batches, with a restart in between."""

import os

from pyspark.sql import functions as F

from martforge.jobs import streams as stream_jobs
from martforge.jobs.common import cleaned, raw
from martforge.operators.grouping import dedupe
from martforge.operators.membership import delete_orphans
from martforge.functions.ids import strip_quotes
from martforge.sources.schemas import RAW_SCHEMAS
from martforge.streaming import cleaning as streams


def land(spark, src_dir, table, parts=4):
    """Split a raw table into batches that arrive one after another, rows out of order."""
    df = spark.read.parquet(f"{src_dir}/{table}.parquet")
    df = df.withColumn("__b", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    return [df.where(F.col("__b") == b).drop("__b") for b in range(parts)]


def same_bag(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_clean_orders_survives_restart(spark, odd_dir, tmp_path):
    landing, out, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    parts = land(spark, odd_dir, "shop_orders")
    os.makedirs(landing)
    for i, p in enumerate(parts):
        p.write.parquet(f"{landing}/batch{i}")
        stream = streams.read_stream(spark, f"{landing}/*", RAW_SCHEMAS["shop_orders"], 1)
        streams.stream_clean_orders(stream, out, cp)
    expected = cleaned(spark, odd_dir)["orders"]
    assert same_bag(spark.read.parquet(out), expected)


def test_stream_collapse_items_counts_across_batches(spark, odd_dir, tmp_path):
    landing, log, cp = str(tmp_path / "landing"), str(tmp_path / "log"), str(tmp_path / "cp")
    parts = land(spark, odd_dir, "shop_order_items")
    os.makedirs(landing)
    for i, p in enumerate(parts):
        p.write.parquet(f"{landing}/batch{i}")
        stream = streams.read_stream(spark, f"{landing}/*", RAW_SCHEMAS["shop_order_items"], 1)
        streams.stream_collapse_items(stream, log, cp)
    expected = cleaned(spark, odd_dir)["items"]
    assert same_bag(streams.current_items(spark, log), expected)


def test_stream_dedupe_reviews_emits_each_id_once(spark, odd_dir, tmp_path):
    landing, out, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    parts = land(spark, odd_dir, "shop_reviews")
    os.makedirs(landing)
    for i, p in enumerate(parts):
        p.write.parquet(f"{landing}/batch{i}")
        stream = streams.read_stream(spark, f"{landing}/*", RAW_SCHEMAS["shop_reviews"], 1)
        streams.stream_dedupe_reviews(stream, out, cp)
    got = spark.read.parquet(out)
    stripped = strip_quotes(raw(spark, odd_dir, "shop_reviews"), ["order_id"])
    assert got.count() == stripped.select("review_id").distinct().count()
    assert got.groupBy("review_id").count().where("count > 1").count() == 0
    assert got.exceptAll(stripped).count() == 0
    ids = dedupe(stripped, ["review_id"]).select("review_id")
    assert same_bag(got.select("review_id"), ids)


def test_stream_orphan_reviews_matches_batch(spark, odd_dir, tmp_path):
    landing, out, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    parts = land(spark, odd_dir, "shop_reviews")
    orders = cleaned(spark, odd_dir)["orders"]
    os.makedirs(landing)
    for i, p in enumerate(parts):
        p.write.parquet(f"{landing}/batch{i}")
        stream = streams.read_stream(spark, f"{landing}/*", RAW_SCHEMAS["shop_reviews"], 1)
        streams.stream_orphan_reviews(stream, orders, out, cp)
    stripped = strip_quotes(raw(spark, odd_dir, "shop_reviews"), ["order_id"])
    assert same_bag(spark.read.parquet(out), delete_orphans(stripped, orders, "order_id", "order_id"))


def test_item_counters_compact_into_snapshots(spark, odd_dir, tmp_path):
    from martforge.sources.store import TableStore
    landing, log, cp = str(tmp_path / "landing"), str(tmp_path / "log"), str(tmp_path / "cp")
    snapshots = TableStore(spark, "stream_snapshots", str(tmp_path / "snap"))
    parts = land(spark, odd_dir, "shop_order_items")
    os.makedirs(landing)
    for i, p in enumerate(parts):
        p.write.parquet(f"{landing}/batch{i}")
        stream = streams.read_stream(spark, f"{landing}/*", RAW_SCHEMAS["shop_order_items"], 1)
        streams.stream_collapse_items(stream, log, cp)
        if i in (1, 2):
            streams.compact_items(spark, log, snapshots)
    expected = cleaned(spark, odd_dir)["items"]
    assert same_bag(streams.current_items(spark, log, snapshots), expected)
    assert same_bag(streams.current_items(spark, log), expected)


def test_item_job_reads_only_updates_after_its_snapshot(spark, odd_dir, tmp_path, monkeypatch):
    source = str(tmp_path / "shop")
    snapshots = []
    compact = streams.compact_items
    monkeypatch.setattr(streams, "compact_items", lambda *args: (compact(*args), snapshots.append(args[2].latest(streams.SNAPSHOT_TABLE))))
    for part in [*land(spark, odd_dir, "shop_order_items"), None]:  # the last run finds nothing new
        if part is not None:
            part.coalesce(1).write.mode("append").parquet(f"{source}/shop_order_items.parquet")
        items = stream_jobs.stream_collapse_items(spark, source)
    assert same_bag(items, cleaned(spark, odd_dir)["items"])
    assert [s and int(s.fingerprint) for s in snapshots] == [None, 0, 1, 2, 2]
    assert snapshots[-1].path == snapshots[-2].path


def test_unpaid_orders_leave_when_their_payment_arrives(spark, odd_dir, tmp_path):
    landing, log, cp = str(tmp_path / "landing"), str(tmp_path / "log"), str(tmp_path / "cp")
    orders, payments = land(spark, odd_dir, "shop_orders"), land(spark, odd_dir, "shop_payments")
    os.makedirs(f"{landing}/payments")
    waiting = []
    for i in range(5):  # the stream stops after each batch; half of the payments come before their orders
        if i < 4:
            orders[i].write.parquet(f"{landing}/orders/batch{i}")
            payments[3 - i].write.parquet(f"{landing}/payments/batch{i}")
        read = lambda name: streams.read_stream(spark, f"{landing}/{name}/*", RAW_SCHEMAS[f"shop_{name}"], 1)
        streams.stream_order_events(read("orders"), read("payments"), log, cp)
        waiting.append({r.order_id for r in streams.unpaid_orders(spark.read.parquet(log)).collect()})
    clean = cleaned(spark, odd_dir)
    expected = (clean["orders"].join(clean["payments"], "order_id", "left_anti").groupBy("order_id")
                .agg(F.min("order_purchase_timestamp").alias("purchased_at")))
    assert same_bag(streams.unpaid_orders(spark.read.parquet(log)), expected) and expected.count() > 0
    assert waiting[0] - waiting[-1] and waiting[-2] == waiting[-1]
