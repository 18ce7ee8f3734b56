"""Scores texts by a language model over word classes.

Every word belongs to one class, and a text's probability is that of each class after the one before it,
times that of each word within its class. Classes are learned by exchange: frequent words have a place of
their own, all others share one with the words of the same ending, and in each round every place moves to
the class whose neighbours are most like its own. Counts of words and of neighbours cover the whole corpus.

Words are known by a 64-bit key, whose low bits name the ending. The counts of the most frequent words go to
all tasks, and their number is bounded. Those of all others stay in a table and are joined, so the vocabulary
may grow with the corpus. Null texts count as empty, and an end follows each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.arrow_text import BYTE_CODES, mix, text_chunks, word_hashes
from martforge.session import write_intermediate

CLASSES = 64
ROUNDS = 10
#: Frequent words with a place of their own, bits of a key that name the ending, and letters of an ending.
OWN_PLACES = 12000
ENDING_BITS = 12
ENDING_BYTES = 3
#: Most words whose counts are sent to all tasks.
MOST_SENT = 1 << 19
#: Tasks that share the places in each round.
CONTEXT_TASKS = 32
#: Share of a class's other neighbours in the chance of one that never followed it.
PRIOR = 1.0
#: Counted keys that a task holds before it passes them on, and bytes of text that it takes at a time.
HELD_KEYS = 1 << 19
TEXT_BYTES = 1 << 19

_ENDINGS = 1 << ENDING_BITS
END = np.int64(np.iinfo(np.int64).max)
END_PLACE = OWN_PLACES + _ENDINGS
PLACES = END_PLACE + 1


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of all words of some texts in a row, with an end after each text, and where the texts start."""
    for data, offsets in text_chunks(texts, TEXT_BYTES):
        hashes, starts, ends = word_hashes(data, offsets)
        ending = np.zeros(len(hashes), np.uint64)
        for i in range(1, ENDING_BYTES + 1):
            ending = mix(ending + np.where(ends - i >= starts, BYTE_CODES[data[np.maximum(ends - i, 0)]], 0).astype(np.uint64))
        keys = (hashes & ~np.uint64(_ENDINGS - 1) | ending >> np.uint64(64 - ENDING_BITS)).view(np.int64)
        last = np.searchsorted(starts, offsets[1:]) + np.arange(len(offsets) - 1)
        out = np.full(len(keys) + len(last), END)
        is_word = np.ones(len(out), bool)
        is_word[last] = False
        out[is_word] = keys
        yield out, np.concatenate([[0], last[:-1] + 1])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _counts(rows: DataFrame, keys_of) -> DataFrame:
    """How often each of the keys that ``keys_of`` yields for the first column of a batch occurs: key, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, seen = np.empty(0, np.int64), np.empty(0, np.int64), []
        for batch in batches:
            for some in keys_of(batch.column(0)):
                seen.append(np.unique(some, return_counts=True))
                if sum(len(k) for k, _ in seen) > HELD_KEYS:
                    keys, counts = _summed(*(np.concatenate(c) for c in zip((keys, counts), *seen)))
                    seen = []
                    if len(keys) > HELD_KEYS:
                        yield pa.record_batch([pa.array(keys), pa.array(counts)], ["key", "n"])
                        keys, counts = keys[:0], counts[:0]
        keys, counts = _summed(*(np.concatenate(c) for c in zip((keys, counts), *seen)))
        yield pa.record_batch([pa.array(keys), pa.array(counts)], ["key", "n"])

    return rows.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass
class Places:
    """The place of each word in the exchange."""
    frequent: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.frequent, keys), max(0, len(self.frequent) - 1))
        own = self.frequent[at] == keys if len(self.frequent) else np.zeros(len(keys), bool)
        return np.where(keys == END, END_PLACE, np.where(own, at, OWN_PLACES + (keys & (_ENDINGS - 1))))


def _neighbours(batch: pa.RecordBatch, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places, and how often each class comes before (first half) and after them."""
    places = batch.column(0).to_numpy()
    lists = batch.column(1)
    row = np.repeat(np.arange(len(places)), lists.value_lengths().to_numpy(zero_copy_only=False))
    flat = lists.flatten()
    other, n = flat.field("other").to_numpy(), flat.field("n").to_numpy()
    column = classes[other % PLACES] + CLASSES * (other // PLACES)
    return places, np.bincount(row * 2 * CLASSES + column, n, len(places) * 2 * CLASSES).reshape(-1, 2 * CLASSES)


def _followers(contexts: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class (column) follows each other class (row)."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES, CLASSES))
        for batch in batches:
            places, near = _neighbours(batch, classes)
            np.add.at(total, classes[places], near[:, CLASSES:])
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total.ravel()[at])], ["at", "n"])

    out = np.zeros(CLASSES * CLASSES)
    for at, n in contexts.mapInArrow(add, "at bigint, n double").groupBy("at").agg(F.sum("n")).collect():
        out[at] = n
    return out.reshape(CLASSES, CLASSES)


def likelihood(follow: np.ndarray) -> float:
    """The part of the corpus's log-likelihood that depends on the classes."""
    f = lambda x: (x * np.log(np.maximum(x, 1))).sum()
    return f(follow) - f(follow.sum(0)) - f(follow.sum(1))


def exchange(contexts: DataFrame, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of every place, and how often each class follows each other one.

    ``contexts`` has a row per place with its neighbours and their counts. The largest places start with a
    class of their own. Class 0 is that of the ends.
    """
    order = np.argsort(-sizes[:END_PLACE], kind="stable")
    classes = np.full(PLACES, CLASSES - 1)
    classes[order[:CLASSES - 2]] = np.arange(1, CLASSES - 1)
    classes[END_PLACE] = 0
    follow = _followers(contexts, classes)
    for turn in range(ROUNDS):
        # the log-likelihood of a place's neighbours, if it were in each of the classes
        chance = np.log(np.concatenate([follow.T + 0.1, follow + 0.1], 1).reshape(CLASSES, -1))
        size = np.log(follow.sum(0) + 1) + np.log(follow.sum(1) + 1)

        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places, near = _neighbours(batch, classes)
                fit = near @ chance.T - near[:, CLASSES:].sum(1, keepdims=True) * size
                yield pa.record_batch([pa.array(places), pa.array(1 + fit[:, 1:].argmax(1))], ["place", "class"])

        moved = classes.copy()
        for place, new in contexts.mapInArrow(move, "place bigint, class bigint").collect():
            # every other place moves in a round, as neighbours that move at once may miss each other
            if place != END_PLACE and (turn == 0 or place % 2 == turn % 2):
                moved[place] = new
        now = _followers(contexts, moved)
        if turn > 1 and likelihood(now) <= likelihood(follow):
            break
        classes, follow = moved, now
    return classes, follow


@dataclass
class ClassModel:
    """Logarithms are decimal. ``sent`` has the keys and counts of the most frequent words, ``counts`` the table of
    all, and ``least_sent`` the least count that is sent."""
    counts: DataFrame
    places: Places
    classes: np.ndarray
    follow: np.ndarray
    sent: tuple[np.ndarray, np.ndarray]
    least_sent: int
    n_tokens: int
    n_words: int
    class_size: np.ndarray
    unseen: np.ndarray
    discount: float


def _bounded(counts: DataFrame) -> int:
    """The least count that at most ``MOST_SENT`` words reach."""
    step = F.floor(4 * F.log2("n")).cast("int")
    least, total = 1 << 62, 0
    for r in counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least")).orderBy(F.desc("step")).collect():
        total += r.words
        if total > MOST_SENT:
            break
        least = r.least
    return least


def fit(docs: DataFrame, text_col: str = "text") -> ClassModel:
    """Learns the model from all texts of ``docs``."""
    texts = docs.select(text_col)
    counts = write_intermediate(_counts(texts, lambda column: (keys for keys, _ in tokens(column))), "words")
    least = _bounded(counts)
    sent = counts.where((F.col("n") >= least) | (F.col("key") == int(END))).toArrow().sort_by("key")
    keys, n = sent["key"].to_numpy(), sent["n"].to_numpy()
    own = np.lexsort((keys, -n))
    places = Places(np.sort(keys[own[keys[own] != END][:OWN_PLACES]]))

    def pairs(column: pa.Array) -> Iterator[np.ndarray]:
        for keys, _ in tokens(column):
            at = places.of(keys)
            yield np.concatenate([[END_PLACE], at[:-1]]) * PLACES + at

    pair = write_intermediate(_counts(texts, pairs), "neighbours")
    first, second = F.floor(F.col("key") / PLACES), F.col("key") % PLACES
    sides = [pair.select(first.alias("place"), (second + PLACES).alias("other"), "n"), pair.select(second.alias("place"), first.alias("other"), "n")]
    contexts = write_intermediate(sides[0].unionByName(sides[1]).repartition(CONTEXT_TASKS, "place").groupBy("place").agg(F.collect_list(F.struct("other", "n")).alias("near")), "contexts")
    sizes = np.zeros(PLACES)
    for place, size in contexts.select("place", F.aggregate("near", F.lit(0).cast("long"), lambda s, x: s + x["n"])).collect():
        sizes[place] = size
    classes, follow = exchange(contexts, sizes)

    def by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = (c.to_numpy() for c in batch.columns)
            at = classes[places.of(keys)]
            sums = [np.bincount(at, w, CLASSES).astype(np.int64) for w in (n, None, n == 1, n == 2)]
            yield pa.record_batch([pa.array(np.arange(CLASSES)), *map(pa.array, sums)], ["class", "size", "words", "once", "twice"])

    sums = np.zeros((CLASSES, 4), np.int64)
    kind = "class bigint, size bigint, words bigint, once bigint, twice bigint"
    for r in counts.select("key", "n").mapInArrow(by_class, kind).groupBy("class").agg(*[F.sum(c) for c in ("size", "words", "once", "twice")]).collect():
        sums[r[0]] = r[1:]
    once, twice = sums[1:, 2].sum(), sums[1:, 3].sum()
    discount = float(np.clip(once / max(1, once + 2 * twice), 0.1, 0.9))
    return ClassModel(counts, places, classes, follow, (keys, n), least, int(sums[:, 0].sum()), int(sums[:, 1].sum()),
                      sums[:, 0], discount * sums[:, 1], discount)


def _class_chances(model: ClassModel) -> np.ndarray:
    """The logarithm of the chance of each class (column) after each other one (row)."""
    size = model.class_size + 1.0
    return np.log10((model.follow + PRIOR * size / size.sum()) / (model.follow.sum(1, keepdims=True) + PRIOR))


def score_texts(docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: its id, ``n_tokens``, those the model has seen (``n_known``), and the decimal logarithm of the
    text's probability by the model (``score``) and by word counts plus one alone (``base_score``).

    Within a class, every count is reduced by a discount, which makes up the chance of an unseen word.
    """
    follows, places, classes, discount = _class_chances(model), model.places, model.classes, model.discount
    sent, sent_n = model.sent
    size = np.log10(np.maximum(model.class_size, 1))
    unseen = np.log10(np.where(model.class_size > 0, np.maximum(model.unseen, 1e-9), 1.0))
    all_words = float(np.log10(model.n_tokens + model.n_words + 1))
    rare_type = pa.list_(pa.int64())
    kind = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()), ("rare", rare_type)])

    def partial(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """The sums over each text, but for the counts of rare words."""
        for texts in batches:
            found = []
            for keys, starts in tokens(texts):
                at = np.minimum(np.searchsorted(sent, keys), max(0, len(sent) - 1))
                known = sent[at] == keys if len(sent) else np.zeros(len(keys), bool)
                n = np.where(known, sent_n[at] if len(sent) else 0, 1)
                group = classes[places.of(keys)]
                within = np.where(known, np.log10(n - discount), 0) - size[group]
                within[keys == END] = 0  # the only word of its class
                score = follows[np.concatenate([[0], group[:-1]]), group] + within
                add = lambda x: np.add.reduceat(x, starts)
                seen = add(known.astype(np.int64))
                length = np.diff(np.append(starts, len(keys)))
                base = add(np.where(known, np.log10(n + 1), 0) - all_words)
                rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length - seen)]).astype(np.int32)), pa.array(keys[~known]))
                found.append(pa.StructArray.from_arrays([*map(pa.array, (length, seen, base, add(score))), rare], fields=list(kind)))
            yield pa.concat_arrays(found) if found else pa.array([], kind)

    part = F.arrow_udf(partial, "n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>")
    texts = write_intermediate(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), part(F.col(text_col)).alias("part"))
                               .select("row", "id", "part.*"), "scores")
    new = F.element_at(F.lit([float(unseen[c]) for c in classes[OWN_PLACES:END_PLACE]]),
                       (F.col("key").bitwiseAND(F.lit(_ENDINGS - 1)) + 1).cast("int"))
    new = F.when(F.col("key") == int(END), 0.0).otherwise(new)
    seen = F.col("n").isNotNull()
    rare = (texts.select("row", F.explode("rare").alias("key")).join(model.counts.where(F.col("n") < model.least_sent), "key", "left")
            .groupBy("row").agg(F.count("n").alias("known"), F.sum(F.when(seen, F.log10(F.col("n") + 1)).otherwise(0.0)).alias("base"),
                                F.sum(F.when(seen, F.log10(F.col("n") - discount)).otherwise(new)).alias("words")))
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return texts.join(rare, "row", "left").select(F.col("id").alias(id_col), "n_tokens", plus("n_known", "known"),
                                                  plus("base_score", "base"), plus("score", "words"))
