"""Streaming jobs over the raw extract: process every file that has arrived, then return
the table the stream maintains.

Each job keys its output and progress folders by the source location, so running it
again on the same source resumes from its last committed micro-batch instead of
starting over; files that arrived since are processed exactly once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from martforge.jobs.common import raw
from martforge.plans.cleaning import clean_orders
from martforge.session import shared_warehouse, write_intermediate
from martforge.sources.schemas import RAW_SCHEMAS
from martforge.sources.store import TableStore
from martforge.streaming import cleaning as streams

STREAM_DB = "shop_streams"


def landing_path(source_dir: str, table: str) -> str:
    """Where the extract files of a table land: the table file or folder, as a glob."""
    return f"{source_dir.rstrip('/')}/{table}.parque[t]"


def _locations(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """Output folder and progress folder of a stream; they sit side by side so that a
    table and the record of what it already holds are always kept (or dropped) together."""
    digest = hashlib.sha256(source.encode()).hexdigest()[:12]
    base = f"{shared_warehouse(spark)}/{STREAM_DB}.db/{name}/{digest}"
    return f"{base}/data", f"{base}/progress"


def _source(spark: SparkSession, source_dir: str, table: str, max_files: int | None):
    path = landing_path(source_dir, table)
    return path, streams.read_stream(spark, path, RAW_SCHEMAS[table], max_files)


def stream_clean_orders(spark: SparkSession, source_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean orders as their extract files arrive; returns the appended orders table."""
    path, orders = _source(spark, source_dir, "shop_orders", max_files_per_trigger)
    sink, checkpoint = _locations(spark, "orders", path)
    streams.stream_clean_orders(orders, sink, checkpoint)
    return spark.read.parquet(sink)


def stream_collapse_items(spark: SparkSession, source_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain collapsed item counters as raw item files arrive; returns the table.

    Each run folds finished updates into a snapshot beside their log, so the next one reads only newer updates."""
    path, items = _source(spark, source_dir, "shop_order_items", max_files_per_trigger)
    log, checkpoint = _locations(spark, "items_updates", path)
    streams.stream_collapse_items(items, log, checkpoint)
    folder, digest = log.removesuffix("/data"), log.split("/")[-2]
    snapshots = TableStore(spark, f"{STREAM_DB}_{digest}", folder)
    streams.compact_items(spark, log, snapshots)
    return streams.current_items(spark, log, snapshots)


def stream_dedupe_reviews(spark: SparkSession, source_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the first copy of each review ID as review files arrive; returns the table."""
    path, reviews = _source(spark, source_dir, "shop_reviews", max_files_per_trigger)
    sink, checkpoint = _locations(spark, "reviews_first_seen", path)
    streams.stream_dedupe_reviews(reviews, sink, checkpoint)
    return spark.read.parquet(sink)


def stream_orphan_reviews(spark: SparkSession, source_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Drop arriving reviews of unknown orders. The IDs of the cleaned orders are stored first, so a
    micro-batch reads them instead of cleaning the orders again."""
    path, reviews = _source(spark, source_dir, "shop_reviews", max_files_per_trigger)
    sink, checkpoint = _locations(spark, "reviews_with_orders", path)
    orders = write_intermediate(clean_orders(raw(spark, source_dir, "shop_orders")).select("order_id").distinct(), "known-orders")
    streams.stream_orphan_reviews(reviews, orders, sink, checkpoint)
    return spark.read.parquet(sink)


def stream_unpaid_orders(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow orders and payments as their files arrive; returns the orders that nobody has paid for yet, which are
    also written to the streams' namespace."""
    path, orders = _source(spark, source_dir, "shop_orders", max_files_per_trigger)
    _, payments = _source(spark, source_dir, "shop_payments", max_files_per_trigger)
    sink, checkpoint = _locations(spark, "order_events", path)
    streams.stream_order_events(orders, payments, sink, checkpoint)
    return TableStore(spark, STREAM_DB).write(streams.unpaid_orders(spark.read.parquet(sink)), "unpaid_orders")
