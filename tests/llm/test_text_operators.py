"""Text operators against plain Python versions, on small rows made up for the tests."""

import collections
import os
import random
import re
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from martforge.llm import byte_bpe, ngram_join, personal_data, quality_crf, quality_rules, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Null, empty, blank, very long and repetitive texts, and texts in other scripts.
ODD_TEXTS = [None, "", " \t\n ", "a", "A b", "x" * 30_000, "same words " * 3_000, "é\u0085ü　ß 日本語 🙂🙂", "\n\n\n", "a\x0bb\x0cc\rd"]


def documents(spark, texts):
    """Documents with two extra columns whose names operators also use for their own work."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], "doc_id long, text string, id string, size int")


def near_copies(rng, n, words=60):
    base = [f"w{rng.randrange(5000)}" for _ in range(words)]
    for _ in range(n):
        copy = list(base)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(words)] = f"v{rng.randrange(5000)}"
        yield " ".join(copy)


def brute_components(texts, n=3, percent=90):
    sets = []
    for t in texts:
        w = WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    parent = list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_similar_documents_match_brute_force(spark, n, percent):
    rng = random.Random(1)
    texts = [*ODD_TEXTS, "A B c", "a b c", "b a c", *near_copies(rng, 120), *near_copies(rng, 30, 200), *near_copies(rng, 40, 25)]
    found = ngram_join.similar_documents(documents(spark, texts), n=n, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(texts, n, percent)


def test_similar_documents_of_an_empty_table(spark):
    assert ngram_join.similar_documents(documents(spark, ["a"]).where("false")).count() == 0


def test_every_close_pair_shares_a_cell_that_neither_leaves():
    rng, ranges = np.random.default_rng(2), ngram_join.HashRanges(90)
    for size in [1, 2, 9, 10, 19, 20, 57, 300, 2000]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
            most = 2 * len(a) * 10 // 190
            gone = rng.integers(0, most // 2 + 1)
            b = np.unique(np.concatenate([a[gone:], rng.integers(0, 1 << 63, most // 2).astype(np.uint64)]))
            if 100 * len(np.intersect1d(a, b)) < 90 * len(np.union1d(a, b)):
                continue
            shared = collections.Counter(k % ngram_join.MOST_PLANS for k in set(ranges.keys(a).tolist()) & set(ranges.keys(b).tolist()))
            assert any(n > ranges.spare[plan] for plan, n in shared.items())


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_tokens_match_the_reference_tokenizer_and_decode_to_the_same_bytes(spark, ranks_path):
    rng = random.Random(3)
    noise = ["".join(chr(rng.choice([rng.randrange(1, 0x500), rng.randrange(0x1F300, 0x1F600)])) for _ in range(200)) for _ in range(20)]
    texts = [*ODD_TEXTS, *noise, "<|endoftext|> it's 'll", "ab" * 2_000]
    bpe = byte_bpe.ByteBpe(spark, ranks_path)
    rows = documents(spark, texts).withColumn("ids", bpe.encode("text")).withColumn("back", bpe.decode("ids")).collect()
    expected = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks_path), special_tokens={})
    for row in rows:
        assert row.ids == expected.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_merging_many_pieces_equals_merging_each(ranks_path):
    ranks, rng = byte_bpe.read_ranks(ranks_path), random.Random(4)
    pieces = [bytes(rng.choice(b"aehrst nio\xc3\xa9") for _ in range(rng.randrange(2, 40))) for _ in range(500)]
    pieces = [p for p in pieces if p not in ranks]
    many = byte_bpe.merge_many(pieces, byte_bpe.PairRanks(ranks))
    assert [np.frombuffer(m, np.int32).tolist() for m in many] == [byte_bpe.merge_bytes(p, ranks) for p in pieces]


def test_measures_match_plain_python(spark):
    texts = [*ODD_TEXTS, "a b c d e f g h i a b c d e f g h", "l1\nl1\n \nl2 ###\nl1", "a a a a a a a a a"]
    rows = quality_rules.measured(documents(spark, texts), "doc_id", "text", "text").collect()
    for r in rows:
        t = texts[r.id] or ""
        w = WORD.findall(t)
        windows = collections.Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        covered = {j for i in range(len(w) - 7) if windows[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in t.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered))


def test_copies_of_a_text_are_one_trial(spark):
    """3,000 copies of one made-up text prove no more than the text itself."""
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(i, text if i < 3000 else text + " !" + "#" * 40, "en", 1) for i in range(3001)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    assert all(r.kept for r in quality_rules.judge(docs.drop("quality"), docs.select("doc_id", "quality")).collect())


def test_cutoffs_need_proof(spark):
    """3,000 good texts without symbols prove a cutoff; 50 do not."""
    good = lambda stratum, n: spark.range(n).selectExpr("id", f"'{stratum}' as stratum", "100L n_words", "500L word_chars", "0L n_symbols",
                                                        "0L n_dup_lines", "0L n_repeat_words", "5L n_lines", "5L n_capitals")
    chosen = quality_rules.cutoffs(good("many", 3000).unionByName(good("few", 50)), 0.02, 0.05).collect()
    assert {r.stratum for r in chosen} == {"many"} and {r.cutoff for r in chosen} == {1 / quality_rules.GRID}
    lost, n, rate = 3, 3000, 0.02 / len(quality_rules.RULES)
    p = sum(np.exp(sum(np.log((n - j) / (j + 1)) for j in range(k)) + k * np.log(rate) + (n - k) * np.log1p(-rate)) for k in range(lost + 1))
    some_bad = good("many", n - lost).unionByName(good("many", lost).withColumn("n_symbols", F.lit(450).cast("long")))
    cut = [r.cutoff for r in quality_rules.cutoffs(some_bad, 0.02, 0.05).collect() if r.rule == "symbols"]
    tests = len(quality_rules.RULES) * (quality_rules.GRID - 1)
    assert (min(cut, default=1) == 1 / quality_rules.GRID) == (p <= 0.05 / tests)


def plain_by_pattern(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    out = [(*m.span(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(*m.span(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    out += [(*m.span(), 2) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    out += [(*m.span(), 3) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(out, key=lambda s: (s[0], s[2]))


def test_plain_spans_match_the_patterns():
    """Texts are glued together from made-up addresses and numbers."""
    rng = random.Random(5)
    parts = ["@", ".", "a", "1", "23", "+", " ", "-", "(", ")", "4111111111111111", "a@b.c", "%", "1.2.3.4", "+1 555 123 4567", "x"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert personal_data.plain_spans(text) == plain_by_pattern(text)


def test_values_are_recognised_again_in_other_forms_and_masked(spark):
    """The number and the address are made up for the test."""
    text = "call +1 (913) 555-3797 or 913-555-3797, mail a.b@c.de. Version 2.0."
    field = personal_data.TokenField.fit([text, "ip 10.0.0.1 and 10.0.0.1, v 3.1", "+1 (913) 555-3797 +1 (913) 555-3797"] * 20)
    docs = documents(spark, [text, *ODD_TEXTS]).withColumn("spans", personal_data.find_personal_data("text", field))
    rows = {r.doc_id: r for r in docs.withColumn("masked", personal_data.masked("text", "spans")).collect()}
    assert [(text[s.start:s.end], s.kind, s.plain) for s in rows[0].spans] == [
        ("+1 (913) 555-3797", "phone", True), ("913-555-3797", "phone", False), ("a.b@c.de", "email", True)]
    assert rows[0].masked == "call [phone] or [phone], mail [email]. Version 2.0."
    assert all(r.masked == r.text and not r.spans for i, r in rows.items() if i)


def test_a_plain_number_reaches_all_its_repeats():
    """The numbers are made up for the test."""
    field = personal_data.TokenField.fit(["+1 (913) 555-3797 then +1 (913) 555-3797 in 20 of 345 cases"] * 50 + ["order 7123456789"] * 25)
    bare, plain = "it was 9135553797 again; ", "call +1 (913) 555-3797 now; "
    assert field.spans([bare * 50]) == [[]]
    for before, after in [(0, 50), (25, 25), (50, 0), (0, 1000)]:
        text = bare * before + plain + bare * after
        found = [(text[start:end], kind, known) for start, end, kind, known in field.spans([text])[0]]
        repeat = ("9135553797", 3, False)
        assert found == [repeat] * before + [("+1 (913) 555-3797", 3, True)] + [repeat] * after


def test_spaced_repeats_of_a_plain_number_are_found():
    """The numbers are made up for the test."""
    field = personal_data.TokenField.fit(["+1 (913) 555-3797 then +1 (913) 555-3797 in 20 of 345 cases"] * 50 + ["order 7123456789"] * 25)
    text = "+1 913 555 3797, then 913 555 3797 or (913) 555-3797 or 9135553797; 5 913 555 3797 but 12 345 6789 and 913 555"
    found = [text[s[0]:s[1]] for s in field.spans([text])[0]]
    assert found == ["+1 913 555 3797", "913 555 3797", "(913) 555-3797", "9135553797", "913 555 3797"]


@pytest.mark.parametrize("text", ["a" * 1_000_000, "\u4e2d" * 1_000_000, " @site.com" * 100_000, "1 " * 500_000, "+1 913 555 3797 " + "913 " * 250_000,
                                  "a.b" * 300_000 + "@"])
def test_long_texts_take_seconds(text):
    field = personal_data.TokenField.fit(["+1 (913) 555-3797 then 12"])
    began = time.process_time()
    field.spans([text])
    assert time.process_time() - began < 20


def labelled(spark):
    """Made-up texts: bad ones shout or carry symbols, toxic ones insult."""
    rng = random.Random(6)
    texts, labels = [], []
    for i in range(600):
        words = [f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(60)]
        good, toxic = i % 5 != 0, i % 7 == 0
        if not good:
            words = [w + "###" for w in words]
        if toxic:
            words[rng.randrange(60)] = rng.choice(["idiot", "idiotic", "loser", "losers"])
        texts.append("\n".join(" ".join(words[k:k + 12]) for k in range(0, 60, 12)))
        labels.append((i, int(good), int(toxic)))
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_classifiers_are_accurate_on_held_out_rows(spark):
    docs, labels = labelled(spark)
    known, asked = labels.where("doc_id % 3 <> 0"), labels.where("doc_id % 3 = 0")
    chain = toxicity.ToxicityChain.fit(docs, known.withColumn("spam", F.col("toxic") * (1 - F.col("quality"))), ["toxic", "spam"])
    wrong = toxicity.judge_toxicity(docs, chain).withColumnRenamed("toxic", "found").join(asked, "doc_id").where("found <> (toxic = 1)").count()
    assert wrong <= 2
    assert toxicity.without_toxic(docs, chain).columns == docs.columns
    field = quality_crf.fit_field(docs, known)
    wrong = docs.withColumn("score", quality_crf.quality_score("text", field)).join(asked, "doc_id").where("(score >= 0.3) <> (quality = 1)").count()
    assert wrong <= 2
    odd = documents(spark, ODD_TEXTS).select(quality_crf.quality_score("text", field).alias("score"), chain.probabilities("text").alias("p")).collect()
    assert all(0 <= r.score <= 1 and 0 <= r.p.p_toxic < 0.5 for r in odd)


def test_classifiers_without_labels(spark):
    docs, labels = labelled(spark)
    assert quality_crf.fit_field(docs, labels.where("false")).base_rate == 0.5
    chain = toxicity.ToxicityChain.fit(docs, labels.where("false"), ["toxic"])
    assert toxicity.judge_toxicity(docs, chain).where("toxic").count() == 0


def test_messages_equal_sums_over_all_labellings():
    rng = np.random.default_rng(7)
    field = quality_crf.LineField(np.zeros(1), rng.normal(size=4), 0.5)
    odds, bounds = rng.normal(size=7), np.array([0, 4, 4, 5, 7])
    forward, backward = field.messages(odds, bounds)
    chance = 1 / (1 + np.exp(-(odds + forward + backward)))
    for a, b in zip(bounds[:-1], bounds[1:]):
        total, good = 0.0, np.zeros(b - a)
        for labels in np.ndindex(*[2] * (b - a)):
            weight = np.exp(sum(odds[a + i] for i, y in enumerate(labels) if y) + sum(field.pull[2 * x + y] for x, y in zip(labels, labels[1:])))
            total, good = total + weight, good + weight * np.array(labels)
        assert np.allclose(chance[a:b], good / total)
