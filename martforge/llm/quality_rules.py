"""Rejects documents by rules whose cutoffs are chosen with a guarantee.

Each rule rejects a document when one of its measures exceeds a cutoff. Labelled good documents
show how many each cutoff would wrongly reject. A cutoff is used only if an exact binomial bound
proves, for its stratum (by default the language), that the rule rejects no more than its part
of ``most_lost`` of all good documents. The confidence holds for every stratum, rule and cutoff
tried together (Bonferroni), so choosing the strictest cutoff that passes keeps the guarantee.
Where labels are too few to prove anything, the rule rejects nothing.

Everything is built-in DataFrame functions, and texts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import write_intermediate

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
#: Words per window when looking for repeated passages within a document.
WINDOW = 8
#: Cutoffs tried per rule: 1/GRID, 2/GRID, ...
GRID = 25
#: Measures from 0 to 1 that a rule may cap.
RULES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
}


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs twice or more."""
    last = F.size(words) - WINDOW + 1
    hashes = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(hashes: Column) -> Column:
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(order: Column) -> Column:
            def twice(x: Column, k: Column) -> Column:
                return ((k > 0) & (F.get(order, k - 1)["h"] == x["h"])) | F.coalesce(F.get(order, k + 1)["h"] == x["h"], F.lit(False))

            starts = F.sort_array(F.transform(F.filter(order, twice), lambda x: x["i"]))
            return F.aggregate(
                starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
                lambda so_far, i: F.struct(i.alias("last"), (so_far["n"] + F.least(F.lit(WINDOW), i - so_far["last"])).alias("n")),
                lambda so_far: so_far["n"])

        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _bound(order, again)).otherwise(0)

    return F.when(last >= 2, _bound(hashes, covered)).otherwise(0)


def text_measures(text: Column | str) -> dict[str, Column]:
    """Counts (long) that the rules use: words and their code points, symbols, capitals, lines
    with a word, those equal to an earlier line, and words in repeated passages."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.split(F.btrim(text, F.lit(SPACES)), SPACE)
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")

    def of_words(words: Column) -> Column:
        none = F.element_at(words, 1) == ""
        return F.struct(F.when(none, 0).otherwise(F.size(words)).alias("n_words"),
                        F.length(F.array_join(words, "")).alias("word_chars"), repeated_words(words).alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))

    return {"of_words": _bound(words, of_words), "of_lines": _bound(lines, of_lines),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)), "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}"))}


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]


def measured(docs: DataFrame, id_col: str, text_col: str, stratum_col: str) -> DataFrame:
    """One row per document: id, stratum, ``print`` (a hash of its text) and the measures of its text (all 0 for null)."""
    raw = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"),
                      F.xxhash64(text_col).alias("print"), *[c.alias(name) for name, c in text_measures(text_col).items()])
    return raw.select("id", "stratum", "print", "of_words.*", "of_lines.*", "n_symbols", "n_capitals").select(
        "id", "stratum", "print", *[F.col(c).cast("long") for c in MEASURES])


def cutoffs(good: DataFrame, most_lost: float, doubt: float) -> DataFrame:
    """(stratum, rule, cutoff) for the rules that may reject, from measured good documents."""
    rate = most_lost / len(RULES)
    values = F.array(*[F.struct(F.lit(name).alias("rule"), F.coalesce(F.expr(f"try_divide({top}, {bottom})"), F.lit(0.0)).alias("value"))
                       for name, (top, bottom) in ((name, rule.split(" / ")) for name, rule in RULES.items())])
    # a value in step s (s/GRID < value <= (s+1)/GRID) exceeds the cutoffs 1/GRID to s/GRID
    steps = (good.select("stratum", F.explode(values).alias("v")).select("stratum", "v.*")
             .withColumn("step", F.least(F.greatest(F.ceil(F.col("value") * GRID) - 1, F.lit(0)), F.lit(GRID)))
             .groupBy("stratum", "rule", "step").agg(F.count("*").alias("n")))
    totals = (steps.groupBy("stratum", "rule")
              .agg(F.sum("n").alias("trials"), F.collect_list(F.struct("step", "n")).alias("held"))
              .withColumn("strata", F.size(F.collect_set("stratum").over(Window.partitionBy()))))
    lost = F.aggregate(F.filter("held", lambda h: h["step"] >= F.col("cut")), F.lit(0).cast("long"), lambda s, h: s + h["n"])
    tried = (totals.withColumn("cut", F.explode(F.sequence(F.lit(1), F.lit(GRID - 1)))).withColumn("lost", lost)
             .where(F.col("lost") < F.col("trials") * rate))
    odds = rate / (1 - rate)
    tail = F.aggregate(
        F.when(F.col("lost") > 0, F.sequence(F.lit(1).cast("long"), "lost")).otherwise(F.array().cast("array<bigint>")),
        F.struct((F.col("trials") * F.log1p(F.lit(-rate))).alias("term"), (F.col("trials") * F.log1p(F.lit(-rate))).alias("total")),
        lambda so_far, j: _bound(
            so_far["term"] + F.log((F.col("trials") - j + 1) / j * odds),
            lambda term: F.struct(term.alias("term"), (F.greatest(term, so_far["total"]) + F.log1p(
                F.exp(-F.abs(term - so_far["total"])))).alias("total"))),
        lambda so_far: so_far["total"])
    proven = tail <= F.log(F.lit(doubt) / (F.col("strata") * len(RULES) * (GRID - 1)))
    return tried.where(proven).groupBy("stratum", "rule").agg((F.min("cut") / GRID).alias("cutoff"))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
          good_col: str = "quality", most_lost: float = 0.02, doubt: float = 0.05, least_words: int = 20,
          most_repeated: int = 30) -> DataFrame:
    """One row per document: its measures, ``base_failed`` (fewer than ``least_words`` words, or
    more than ``most_repeated`` percent of them in repeated passages), ``broken_rule`` (the first
    rule whose cutoff it exceeds, or null) and ``kept``.

    ``labels`` holds ids with ``good_col`` 1 for good documents. With confidence 1 - ``doubt``, the
    rules together reject at most ``most_lost`` of the good documents of each stratum.
    """
    docs = write_intermediate(measured(docs, id_col, text_col, stratum_col), "measures")
    docs = docs.withColumn("base_failed", (F.col("n_words") < least_words)
                           | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    good = labels.where(F.col(good_col) == 1).select(F.col(id_col).alias("id")).distinct()
    trials = docs.where("not base_failed").join(good, "id").dropDuplicates(["stratum", "print"])  # copies prove nothing new
    chosen = (cutoffs(trials, most_lost, doubt)
              .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))
    broken = F.coalesce(*[F.when(F.expr(f"try_divide({rule.replace(' / ', ', ')})") > F.col("cutoffs")[name], F.lit(name))
                          for name, rule in RULES.items()])
    return (docs.join(chosen, "stratum", "left").withColumn("broken_rule", broken)
            .select(F.col("id").alias(id_col), *MEASURES, "base_failed", "broken_rule",
                    (~F.col("base_failed") & F.col("broken_rule").isNull()).alias("kept")))
