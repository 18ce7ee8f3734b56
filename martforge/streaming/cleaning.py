"""Streaming versions of the row-level cleaning steps.

Raw extract files land in a folder; each job reads them with Structured Streaming, applies
the same expressions as the batch cleaners and writes to a table that survives restarts:

* stateless steps (order cleaning, orphan reviews) and first-seen deduplication write
  through the Parquet file sink, whose commit log makes output exactly-once;
* the collapsed items keep one counter per group in the state store and append every
  updated group, tagged with its micro-batch ID, to an update log partitioned by that ID;
  the current table is the newest update per group. A micro-batch replayed after a
  failure appends the same rows again, which the newest-per-group read absorbs.
  ``compact_items`` folds the log into a versioned snapshot so that reads only scan the
  partitions of later micro-batches.

No watermark is set anywhere: late rows must still be counted, so per-key state is kept
for the life of the stream (use a RocksDB state store for large key sets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martforge.functions.ids import strip_quotes
from martforge.operators.membership import delete_orphans
from martforge.plans.cleaning import ITEM_GROUP_KEYS, clean_orders, clean_payments


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files that appear under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that has arrived."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append_files(df: DataFrame, sink: str, checkpoint: str) -> None:
    query = (df.writeStream.format("parquet").outputMode("append")
             .option("path", sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_available(query)


def stream_clean_orders(orders: DataFrame, sink: str, checkpoint: str) -> None:
    """Clean each arriving order row on its own and append it to the orders table."""
    _append_files(clean_orders(orders), sink, checkpoint)


def stream_dedupe_reviews(reviews: DataFrame, sink: str, checkpoint: str) -> None:
    """Append a review only the first time its (quote-stripped) review ID is seen.

    The set of seen IDs, NULL included as one ID, is the query's durable state.
    """
    stripped = strip_quotes(reviews, ["order_id"])
    _append_files(stripped.dropDuplicates(["review_id"]), sink, checkpoint)


def stream_orphan_reviews(reviews: DataFrame, orders: DataFrame, sink: str, checkpoint: str) -> None:
    """Append arriving reviews unless their order ID is ``NOT IN`` the cleaned order IDs.

    ``orders`` is a complete (static) table; each micro-batch joins to its distinct IDs
    and reads its one-row NULL summary, so SQL's NULL rules hold per review.
    """
    stripped = strip_quotes(reviews, ["order_id"])
    _append_files(delete_orphans(stripped, orders, "order_id", "order_id"), sink, checkpoint)


def stream_order_events(orders: DataFrame, payments: DataFrame, sink: str, checkpoint: str) -> None:
    """Append the purchase time of each arriving order and a mark for each payment, whatever its type or value.

    Both sources belong to one query, so one record of progress covers them.
    """
    bought = clean_orders(orders).select("order_id", F.col("order_purchase_timestamp").alias("purchased_at"), F.lit(False).alias("paid"))
    paid = clean_payments(payments).select("order_id", F.lit(None).cast("timestamp_ntz").alias("purchased_at"), F.lit(True).alias("paid"))
    _append_files(bought.unionByName(paid), sink, checkpoint)


def unpaid_orders(events: DataFrame) -> DataFrame:
    """Orders without a payment so far, with their earliest purchase time.

    Only a minimum and a maximum are taken per order, so the order in which rows arrived and repeated rows make no
    difference, and no state has to wait for late payments.
    """
    return (events.where("order_id IS NOT NULL").groupBy("order_id")
            .agg(F.min("purchased_at").alias("purchased_at"), F.max("paid").alias("paid"))
            .where("NOT paid").select("order_id", "purchased_at"))


def stream_collapse_items(items: DataFrame, update_log: str, checkpoint: str) -> None:
    """Keep a product counter per item group in state and log every updated group."""
    stripped = strip_quotes(items, ["order_id", "product_id"])
    counters = stripped.groupBy(*ITEM_GROUP_KEYS).agg(
        F.count(F.col("product_id")).alias("product_counter"))

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("batch_id").parquet(update_log))

    query = (counters.writeStream.outputMode("update").foreachBatch(append_updates)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(query)


SNAPSHOT_TABLE = "items_snapshot"


def _newest_per_group(updates: DataFrame) -> DataFrame:
    newest = updates.groupBy(*ITEM_GROUP_KEYS).agg(
        F.max(F.struct("batch_id", "product_counter")).alias("__u"))
    return newest.select(*ITEM_GROUP_KEYS,
                         F.col("__u").getField("product_counter").alias("product_counter"),
                         F.col("__u").getField("batch_id").alias("batch_id"))


def _items_with_batch(spark: SparkSession, update_log: str, snapshots=None) -> DataFrame:
    log = spark.read.parquet(update_log)
    log = log.select(*ITEM_GROUP_KEYS, "product_counter", F.col("batch_id").cast("long"))
    commit = snapshots.latest(SNAPSHOT_TABLE) if snapshots is not None else None
    if commit is not None:
        upto = int(commit.fingerprint)
        snap = spark.read.schema(commit.schema).parquet(commit.path)
        log = snap.unionByName(log.where(F.col("batch_id") > upto))
    return _newest_per_group(log)


def current_items(spark: SparkSession, update_log: str, snapshots=None) -> DataFrame:
    """The collapsed items table: the newest logged counter of each group.

    The log is partitioned by micro-batch ID. With a snapshot store (see
    ``compact_items``) only the batches after the newest snapshot are read.
    """
    return _items_with_batch(spark, update_log, snapshots).drop("batch_id")


def compact_items(spark: SparkSession, update_log: str, snapshots) -> None:
    """Fold the update log into a new snapshot version of the items table.

    The snapshot records the last micro-batch it includes, so later reads combine it with
    newer log partitions only. The newest micro-batch may still be being written, so it is left
    to the next snapshot. Without other new micro-batches there is nothing to do. Old log partitions
    and snapshots are left in place.
    """
    batch = F.col("batch_id").cast("long")
    log = spark.read.parquet(update_log)
    upto = log.where(batch < log.agg(F.max(batch)).scalar()).agg(F.max(batch)).first()[0]
    last = snapshots.latest(SNAPSHOT_TABLE)
    if upto is None or last is not None and int(last.fingerprint) >= upto:
        return
    current = _items_with_batch(spark, update_log, snapshots).where(F.col("batch_id") <= upto)
    snapshots.write(current, SNAPSHOT_TABLE, fingerprint=str(upto))
