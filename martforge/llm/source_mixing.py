"""Mixes the sources of a corpus to target weights by systematic sampling.

The targets share a multiple of all words by weight, and none exceeds a multiple of its
source's own words. Every document of a source is expected ``target / source_size`` times.
Along the source these expectations are added up, a random offset is put in front, and the
document is taken once for each whole number that its part of the sum crosses. Documents are
therefore taken the expected number of times, rounded down or up, and as each stretch of the
source is ordered by size, the words taken stay near the target.

Everything is built-in DataFrame functions. The sum runs within buckets of a few thousand
documents that start where the bucket before ends, so a source that holds most of the corpus
is spread over many tasks. The offset follows from the source's name and ``seed``: reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.row_keys import with_row_keys
from martforge.session import write_intermediate

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
BUCKET_DOCUMENTS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``target`` words for each row of ``sizes`` (source, source_size, ...).

    Sources weigh ``weights`` in the order of their names' code points, repeating, null last, and
    share ``share`` times all words. A target stops at ``most`` times its source's size, and the
    excess goes to the others by weight until none is above. One row per source: this runs in
    one task.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1)
    ranked = ranked.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    # sources reach their limit in this order as the words per weight rise
    order = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ranked = ranked.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    ranked = ranked.withColumn("level", F.max(fits).over(everything))
    return ranked.withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), "limit")).select(
        *sizes.columns, "target")


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 7) -> DataFrame:
    """How often each document is taken: id, ``size`` (its words; 0 for null), ``source_size``,
    ``target`` (words wanted of its source) and ``copies``. A source without words has target 0
    and is not taken. Ids must be unique."""
    sized = write_intermediate(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")),
                             weights, share, most)
    sources = sources.withColumnRenamed("source", "of")
    sized = sized.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "bucket", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BUCKET_DOCUMENTS)))
    along = Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sized.groupBy("of", "bucket").agg(F.count("*").alias("held"))
              .select(F.col("of").alias("of_"), F.col("bucket").alias("bucket_"),
                      F.coalesce(F.sum("held").over(along), F.lit(0)).alias("start")))
    # every other bucket runs from large to small, so that neighbours meet at like sizes
    turned = F.when(F.col("bucket") % 2 == 0, F.col("size")).otherwise(-F.col("size"))
    within = Window.partitionBy("source", "bucket").orderBy(turned, F.xxhash64("id", F.lit(seed)), "id")
    place = F.col("start") + F.row_number().over(within)
    expected = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)

    def crossed(places: Column) -> Column:
        return F.floor(places * F.col("expected") + F.col("offset"))

    return (sized.join(starts, F.col("of").eqNullSafe(F.col("of_")) & (F.col("bucket") == F.col("bucket_")))
            .withColumns({"place": place, "expected": expected, "offset": offset})
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (crossed(F.col("place")) - crossed(F.col("place") - 1)).alias("copies")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents themselves, each as often as ``mixing_plan`` takes it. Rows without an id, or with
    that of another row, count as documents of their own."""
    rows = with_row_keys(docs, id_col)
    plan = mixing_plan(rows, "_row", **options).where("copies > 0").select("_row", "copies")
    return (rows.select("_row", F.struct("*").alias("doc")).join(plan, "_row")
            .select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*").select(docs.columns))
