"""Versioned tables: interrupted writes stay invisible and builds resume without repeats."""

import os
import threading
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from martforge.jobs import warehouse
from martforge.plans.warehouse import BuildStopped
from martforge.session import shared_warehouse
from martforge.sources.store import TableStore


def test_write_read_and_replace(spark, tmp_path):
    store = TableStore(spark, "store_test", str(tmp_path))
    store.write(spark.range(3), "t")
    assert store.read("t").count() == 3
    store.write(spark.range(5), "t")
    assert store.read("t").count() == 5
    assert spark.table("store_test.t").count() == 5


def test_appended_rows_join_those_before(spark, tmp_path):
    store = TableStore(spark, "store_append", str(tmp_path))
    with pytest.raises(ValueError, match="no version"):
        store.append(spark.range(1), "t")
    store.write(spark.range(3).withColumn("x", F.lit("a")), "t", build_id="one")
    store.append(spark.range(3, 5).select(F.lit("b").alias("x"), "id"), "t", build_id="two")
    assert sorted(map(tuple, spark.table("store_append.t").collect())) == [(0, "a"), (1, "a"), (2, "a"), (3, "b"), (4, "b")]
    assert store.read("t").count() == 5 and store.read("t", "one").count() == 3
    assert store.read("t", "two", added_only=True).count() == 2
    store.write(spark.range(1), "t")
    assert store.read("t").count() == 1 == spark.table("store_append.t").count()


def test_readers_always_find_a_table_that_is_replaced(spark, tmp_path):
    store = TableStore(spark, "store_replace", str(tmp_path))
    store.write(spark.range(2), "t")
    stop, missing = threading.Event(), []

    def read():
        while not stop.is_set():
            if not spark.catalog.tableExists("store_replace.t"):
                missing.append(1)

    reader = threading.Thread(target=read)
    reader.start()
    for _ in range(5):
        store.write(spark.range(2), "t")
    stop.set()
    reader.join()
    assert not missing


def test_partitioned_table_without_rows(spark, tmp_path):
    store = TableStore(spark, "store_empty", str(tmp_path))
    store.write(spark.range(3).withColumn("month", F.lit("2017-01")).where("id > 5"), "t", partition_by=["month"])
    assert spark.table("store_empty.t").count() == 0 == store.read("t").count()
    store.write(spark.range(3).withColumn("month", F.lit("2017-01")), "t", partition_by=["month"])
    assert {tuple(r) for r in spark.table("store_empty.t").collect()} == {(i, "2017-01") for i in range(3)}


def test_interrupted_write_is_invisible(spark, tmp_path):
    store = TableStore(spark, "store_stop", str(tmp_path))
    store.write(spark.range(2), "t", build_id="b1")

    def stop(name):
        raise BuildStopped(name)

    with pytest.raises(BuildStopped):
        store.write(spark.range(7), "t", build_id="b1", on_written=stop)
    assert store.read("t").count() == 2


def test_build_resumes_and_matches_uninterrupted(spark, sf0001, tmp_path):
    root = str(tmp_path)
    seen = []

    def stop_on_third(name):
        seen.append(name)
        if len(seen) == 3:
            raise BuildStopped(name)

    with pytest.raises(BuildStopped):
        warehouse.build_warehouse(spark, sf0001, root, build_id="b", on_written=stop_on_third)
    _, resumed = warehouse.build_warehouse(spark, sf0001, root, build_id="b", resume=True)
    counts = {k: v.count() for k, v in resumed.items()}
    _, fresh = warehouse.build_warehouse(spark, f"{sf0001}", str(tmp_path / "fresh"))
    assert counts == {k: v.count() for k, v in fresh.items()}
    for name in resumed:
        assert resumed[name].exceptAll(fresh[name]).count() == 0
    commits = TableStore(spark, "shop_dwh", root).commits().where(F.col("build_id") == "b")
    per_table = {r.table_name: r["count"] for r in commits.groupBy("table_name").count().collect()}
    assert per_table == {name: 1 for name in resumed}


@pytest.mark.parametrize("master,folder,fits", [
    ("local[4]", f"file:{os.getcwd()}/spark-warehouse", True),
    ("spark://cluster:7077", f"file:{os.getcwd()}/spark-warehouse", False),
    ("spark://cluster:7077", "file:/mnt/shared/spark-warehouse", True),
    ("yarn", "hdfs://names/warehouse/", True)])
def test_a_cluster_needs_a_shared_warehouse(master, folder, fits):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={"spark.sql.warehouse.dir": folder}, sparkContext=context)
    if fits:
        assert shared_warehouse(session) == folder.rstrip("/")
    else:
        with pytest.raises(ValueError, match="shared storage"):
            shared_warehouse(session)


@pytest.mark.parametrize("master,folder", [("spark://cluster:7077", "hdfs://names/kept/warehouse"), ("local-cluster[2,1,1024]", "hdfs://names/kept/warehouse"),
                                           ("local[4]", f"file:{os.getcwd()}/spark-warehouse")])
def test_a_cluster_without_a_warehouse_uses_its_checkpoint_folder(master, folder):
    conf = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse", "spark.checkpoint.dir": "hdfs://names/kept/"}
    assert shared_warehouse(SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master))) == folder
