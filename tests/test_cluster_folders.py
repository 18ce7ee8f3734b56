"""Jobs that write also run on a cluster whose warehouse folder was left at Spark's default."""

import os

import pytest

from martforge.jobs import buyers, cleaning, orders, streams, warehouse

#: Each job with a folder that it writes.
WRITERS = [
    (warehouse.build_star_schema, "shop_dwh.db/fact_sales"),
    (cleaning.backfill_categories, "shop_oltp.db/translation"),
    (cleaning.backfill_locations, "shop_oltp.db/geolocation_backfilled"),
    (cleaning.backfill_zip_keys, "shop_oltp.db/geolocation_zip_backfilled"),
    (cleaning.clean_all_tables, "shop_oltp.db/translation"),
    (cleaning.clean_order_items, "shop_oltp.db/items"),
    (cleaning.clean_orders, "shop_oltp.db/orders"),
    (cleaning.clean_payments, "shop_oltp.db/payments"),
    (cleaning.clean_places, "shop_oltp.db/geolocation"),
    (cleaning.clean_reviews, "shop_oltp.db/reviews"),
    (buyers.customer_address_history, "shop_dwh.db/customer_addresses"),
    (warehouse.dim_customers, "shop_dwh.db/dim_customers"),
    (warehouse.dim_orders, "shop_dwh.db/dim_orders"),
    (warehouse.dim_products, "shop_dwh.db/dim_products"),
    (warehouse.dim_sellers, "shop_dwh.db/dim_sellers"),
    (warehouse.fact_sales, "shop_dwh.db/fact_sales"),
    (warehouse.empty_warehouse_schema, "shop_dwh_schema.db/fact_sales"),
    (orders.order_documents, "order_documents"),
    (cleaning.quarantine_rejected_rows, "shop_oltp.db/rejected_rows"),
    (warehouse.rebuild_after_stop, "shop_dwh.db/fact_sales"),
    (streams.stream_collapse_items, "shop_streams.db/items_updates"),
    (streams.stream_clean_orders, "shop_streams.db/orders"),
]


@pytest.fixture
def cluster(spark, monkeypatch, tmp_path):
    """The session as a cluster shows it that only shares its checkpoint folder."""
    settings = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse", "spark.checkpoint.dir": str(tmp_path)}
    get = type(spark.conf).get
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, *default: settings.get(key) or get(conf, key, *default))
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    return spark


@pytest.mark.parametrize("job,folder", WRITERS, ids=[job.__name__ for job, _ in WRITERS])
def test_tables_go_to_the_shared_folder(cluster, sf0001, tmp_path, job, folder):
    assert job(cluster, sf0001).columns
    assert os.listdir(tmp_path / "warehouse" / folder)


@pytest.fixture
def cluster_by_context(cluster, monkeypatch, tmp_path):
    """The same cluster where only ``setCheckpointDir`` names the shared folder."""
    get, context = type(cluster.conf).get, cluster.sparkContext
    monkeypatch.setattr(type(cluster.conf), "get", lambda conf, key, *default: default[0] if key == "spark.checkpoint.dir" else get(conf, key, *default))
    before = context.getCheckpointDir()
    context.setCheckpointDir(str(tmp_path))
    yield cluster
    context.setCheckpointDir(os.path.dirname(before))


@pytest.mark.parametrize("job", [
    cleaning.backfill_categories,
    cleaning.backfill_locations,
    cleaning.backfill_zip_keys,
    cleaning.clean_all_tables,
    cleaning.clean_order_items,
    cleaning.clean_orders,
    cleaning.clean_payments,
    cleaning.clean_places,
    cleaning.clean_reviews,
    buyers.customer_address_history,
    warehouse.dim_customers,
    warehouse.dim_orders,
    warehouse.dim_products,
    warehouse.dim_sellers,
    warehouse.fact_sales,
    warehouse.empty_warehouse_schema,
    orders.order_documents,
    cleaning.quarantine_rejected_rows,
    warehouse.rebuild_after_stop,
    streams.stream_collapse_items,
    streams.stream_clean_orders,
], ids=lambda job: job.__name__)
def test_tables_go_to_the_folder_set_on_the_context(cluster_by_context, sf0001, tmp_path, job):
    assert job(cluster_by_context, sf0001).columns
    assert os.listdir(tmp_path / "warehouse" / dict(WRITERS)[job])
