"""Exact similarity join of documents on the Jaccard distance of their word n-gram sets.

Jaccard distance is a metric, so distances to a few pivots settle most pairs:

* Equal sets are one point of the space. Only the document with the smallest id goes on.
* A *cell* gathers documents that agree on a whole hash range of their n-grams. Two sets that
  are close enough differ in so few n-grams that they must agree on several of the ranges, so
  each document can leave its fullest cells and every link still lies inside a cell. Documents
  that share no cell are further apart than the radius and are never compared, whatever lines
  or passages they have in common.
* The most central document of each cell is its pivot. The members of the cells that share a
  pivot form its region and measure their exact distance to it. Those within the radius link to
  the pivot and so belong to one component.
* A region that still holds several components is joined again. Members outside its largest
  component meet every member whose distance to the pivot lies within the radius of their own;
  by the triangle inequality, no others can link. This is done in blocks of bounded size that
  return nothing but links, so a large group is spread over many tasks and no link is lost.

N-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm.arrow_text import ODD, mix, prefix_sums, small_batches, text_chunks, word_hashes
from martforge.llm.bloom_filter import maybe_listed, not_listed
from martforge.operators.components import connected_components
from martforge.session import write_intermediate

#: Sizes from one bound to the next share a division into hash ranges.
SIZE_STEP = 1.5
#: Ranges without n-grams that a set may leave out.
EMPTY_RANGES = 2
#: Fullest cells that a document may leave, for each n-gram that linked sets can differ in.
LEFT_CELLS = 0.5
#: Divisions are numbered in the low bits of a cell's key.
MOST_PLANS = 64
#: Documents outside the largest component of a region, and members, that one block compares.
BLOCK_OUTER, BLOCK_MEMBERS = 256, 1024
#: Columns of the 0/1 matrix that a block multiplies at a time.
BLOCK_COLUMNS = 4096


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its ``n``-word sequences. Words are what lies
    between ASCII white space, with A-Z lower-cased. A text of fewer words is one sequence."""
    for data, offsets in text_chunks(texts):
        words, starts, _ = word_hashes(data, offsets)
        grams = words
        for k in range(1, n):
            grams = mix(grams[:-1] * ODD + words[k:])
        bounds = np.searchsorted(starts, offsets)
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if last - first >= n:
                yield np.unique(grams[first:last - n + 1])
            elif last > first:
                short = words[first:first + 1]
                for k in range(first + 1, last):
                    short = mix(short * ODD + words[k:k + 1])
                yield short + np.uint64(last - first)
            else:
                yield words[:0]


class HashRanges:
    """Divides the n-grams of a set into hash ranges. Two sets whose similarity is at least
    ``percent`` agree on more ranges with n-grams than ``spare`` of their division."""

    def __init__(self, percent: int):
        self.percent = percent
        self.lows, self.counts, self.spare = [1], [], []
        self.bounds: dict[int, np.ndarray] = {}
        for _ in range(MOST_PLANS):
            low = self.lows[-1]
            self.lows.append(max(low + 1, int(low * SIZE_STEP)))
            high = self.lows[-1] - 1
            differ = (high + high * 100 // percent) * (100 - percent) // (100 + percent)
            self.spare.append(int(LEFT_CELLS * differ))
            self.counts.append(differ + 1 + EMPTY_RANGES + self.spare[-1])

    def plans(self, size: int) -> range:
        """Divisions that a set of ``size`` takes part in: that of its own size, and that of any
        smaller set it may be linked with."""
        least = -(-size * self.percent // 100)
        return range(bisect_right(self.lows, least) - 1, bisect_right(self.lows, size))

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """One hash per range and division. Ranges without n-grams are left out, unless the set
        has too many of them; then linked sets may agree on nothing else."""
        out = []
        sums = prefix_sums(mix(grams ^ ODD))
        for plan in self.plans(len(grams)) if len(grams) else ():
            m = self.counts[plan]
            if plan not in self.bounds:
                self.bounds[plan] = np.arange(1, m, dtype=np.uint64) * np.uint64((1 << 64) // m)
            cuts = np.concatenate([[0], np.searchsorted(grams, self.bounds[plan]), [len(grams)]])
            filled = cuts[1:] > cuts[:-1]
            keys = mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(np.arange(m, dtype=np.uint64)))
            keys = keys & ~np.uint64(MOST_PLANS - 1) | np.uint64(plan)
            out.append(keys if (~filled).sum() > EMPTY_RANGES else keys[filled])
        return np.concatenate(out) if out else np.empty(0, np.uint64)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    flat = np.concatenate([*parts, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(prefix_sums(np.array([len(p) for p in parts], np.int32))), pa.array(flat))


def ngrams(text: Column | str, n: int) -> Column:
    """Sorted distinct n-gram hashes of a text; empty for null and for texts without words."""

    @F.arrow_udf("array<bigint>")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small_batches(batches, 2048):
            yield _lists(list(ngram_sets(texts, n)))

    return sets(text)


def set_prints(text: Column | str, n: int) -> Column:
    """Size and fingerprint of a text's n-gram set."""
    kind = T.StructType([T.StructField(name, T.LongType()) for name in ("size", "print_1", "print_2")])

    @F.arrow_udf(kind)
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small_batches(batches, 2048):
            rows = [(len(grams), mix(grams).sum(dtype=np.uint64), mix(grams + ODD).sum(dtype=np.uint64))
                    for grams in ngram_sets(texts, n)]
            columns = np.array(rows, np.uint64).reshape(-1, 3).view(np.int64).T
            yield pa.StructArray.from_arrays([pa.array(c.copy()) for c in columns], kind.names)

    return prints(text)


def set_cells(text: Column | str, n: int, percent: int) -> Column:
    """Cell keys of a text's n-gram set."""

    @F.arrow_udf("array<bigint>")
    def cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranges = HashRanges(percent)
        for texts in small_batches(batches, 2048):
            yield _lists([ranges.keys(grams) for grams in ngram_sets(texts, n)])

    return cells(text)


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the sizes of the intersection and the union of their sets."""
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("grams").alias("grams_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("grams").alias("grams_b")), "b")
            .select("a", "b", F.size("grams_a").alias("n_a"), F.size("grams_b").alias("n_b"),
                    F.size(F.array_intersect("grams_a", "grams_b")).alias("shared"))
            .select("a", "b", "shared", (F.col("n_a") + F.col("n_b") - F.col("shared")).alias("joined")))


def _shared(rows: np.ndarray, grams: np.ndarray, n: int, n_outer: int) -> np.ndarray:
    """Sizes of the intersections of the first ``n_outer`` of ``n`` sets with all of them, where
    ``grams`` holds the elements of the sets and ``rows`` the set of each."""
    _, column, count = np.unique(grams, return_inverse=True, return_counts=True)
    held = count[column] > 1
    rows, (_, column) = rows[held], np.unique(column[held], return_inverse=True)
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    out = np.zeros((n_outer, n), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_COLUMNS):
        a, b = np.searchsorted(column, [first, first + BLOCK_COLUMNS])
        held = np.zeros((n, BLOCK_COLUMNS), np.float32)
        held[rows[a:b], column[a:b] - first] = 1
        out += held[:n_outer] @ held.T
    return out


def _block_links(percent: int):
    def links(block: pa.Table) -> pa.Table:
        block = block.sort_by([("outer", "descending")]).combine_chunks()
        ids, component = (block[c].to_numpy() for c in ("id", "component"))
        sizes = pc.list_value_length(block["grams"]).to_numpy()
        n_outer = int(pc.sum(block["outer"]).as_py() or 0)
        shared = _shared(np.repeat(np.arange(len(ids)), sizes), pc.list_flatten(block["grams"]).to_numpy(), len(ids), n_outer)
        close = 100 * shared.astype(np.int64) >= percent * (sizes[:n_outer, None] + sizes - shared.astype(np.int64))
        a, b = np.nonzero(close & (component[:n_outer, None] != component))
        return pa.table({"a": ids[a], "b": ids[b]})

    return links


def _components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components (node, component) of the documents in ``members`` (cell, id, central)."""
    pivots = members.groupBy("cell").agg(F.max_by("id", F.struct("central", "id")).alias("pivot"))
    met = members.join(pivots, "cell").where("id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b"))
    measured = write_intermediate(_measured(met.distinct(), sets), "measured")
    links = measured.where(100 * F.col("shared") >= percent * F.col("joined")).select("a", "b")
    of = connected_components(links)
    region = write_intermediate(
        measured.select(F.col("a").alias("pivot"), F.col("b").alias("id"), F.expr("1 - shared / joined").alias("away"))
        .join(of, F.col("id") == F.col("node"), "left")
        .select("pivot", "id", "away", F.coalesce("component", "id").alias("component")), "regions")
    largest = (region.groupBy("pivot", "component").agg(F.count("*").alias("n"), F.min("away").alias("low"), F.max("away").alias("high"))
               .groupBy("pivot").agg(F.max(F.struct("n", "component", "low", "high")).alias("main"), F.sum("n").alias("n"),
                                     F.count("*").alias("components"))
               .where("components > 1")
               .select("pivot", "main.component", "n", (F.col("n") - F.col("main.n")).alias("n_outer"))
               .withColumnRenamed("component", "main"))
    reach = 1 - percent / 100 + 1e-9
    region = region.join(largest, "pivot").withColumn("outer", F.col("component") != F.col("main"))
    window = (region.where("outer").groupBy("pivot")
              .agg((F.min("away") - reach).alias("low"), (F.max("away") + reach).alias("high")))
    region = region.join(window, "pivot").where("away between low and high")

    def block(count: str, size: int, own: bool) -> Column:
        blocks = F.ceil(F.col(count) / size)
        return (F.array(F.pmod(F.xxhash64("id"), blocks)) if own else F.sequence(F.lit(0).cast("long"), blocks - 1))

    parts = [region.where("outer" if outer else "true").select(
        "pivot", "id", "component", F.lit(outer).alias("outer"), F.explode(block("n_outer", BLOCK_OUTER, outer)).alias("x"),
        block("n", BLOCK_MEMBERS, not outer).alias("ys")).select("*", F.explode("ys").alias("y")).drop("ys")
        for outer in (True, False)]
    found = (parts[0].unionByName(parts[1]).join(sets, "id").groupBy("pivot", "x", "y")
             .applyInArrow(_block_links(percent), "a bigint, b bigint"))
    return connected_components(links.unionByName(write_intermediate(found, "links")))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 3,
                      percent: int = 90) -> DataFrame:
    """One row per document: its id, ``n_shingles`` (the size of its n-gram set) and
    ``component_id``, the smallest id that is reachable over links from it.

    Two documents link when their sets have a Jaccard similarity of ``percent`` / 100 or more.
    Null texts and texts without words have an empty set and are linked with nothing. Ids must
    be unique whole numbers; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    keyed = write_intermediate(docs.select("id", set_prints("text", n).alias("k")).select("id", "k.*"), "prints")
    same = ["size", "print_1", "print_2"]
    first = keyed.where("size > 0").groupBy(*same).agg(F.min("id").alias("first"))
    copies = write_intermediate(keyed.select("id", *same).join(first, same).where("id <> first").select("id"), "copies")
    # cells take as much room as the texts, so they are worked out where they are needed and not stored
    spread = (not_listed(docs, copies, "id").select("id", set_cells("text", n, percent).alias("cells"))
              .select("id", F.explode(F.array_distinct("cells")).alias("cell")))
    in_cell = write_intermediate(
        spread.selectExpr("cell", "id", "count(*) over (partition by cell) as n").where("n > 1"), "cells")
    spare = F.element_at(F.array(*map(F.lit, HashRanges(percent).spare)), (F.col("plan") + 1).cast("int"))
    fullest = Window.partitionBy("id", "plan").orderBy(F.desc("n"), "cell")
    members = write_intermediate(
        in_cell.withColumn("plan", F.col("cell").bitwiseAND(F.lit(MOST_PLANS - 1)))
        .withColumn("fullest", F.row_number().over(fullest)).where(F.col("fullest") > spare)
        .selectExpr("cell", "id", "count(*) over (partition by cell) as n").where("n > 1"), "cells")
    central = write_intermediate(members.groupBy("id").agg(F.sum("n").alias("central")), "central")
    near = maybe_listed(docs, central, "id", move_rows=False)  # few texts are left to be moved
    sets = write_intermediate(near.join(central.select("id"), "id", "left_semi")
                              .select("id", ngrams("text", n).alias("grams")), "sets")
    of = _components(members.join(central, "id").select("cell", "id", "central"), sets, percent)
    return (keyed.select("id", *same).join(first, same, "left")
            .join(of, F.col("first") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "first", "id").alias("component_id")))
