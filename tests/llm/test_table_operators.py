"""Operators on pages, chats, vectors and sources against plain Python versions, on made-up rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from martforge.llm import bloom_filter, byte_bpe, chat_formatting, row_keys, source_mixing, url_filters, vector_top_k
from martforge.operators import components


def test_urls_are_judged_by_the_longest_rule_or_the_list(spark):
    rules = [url_filters.Rule("allow", "org", "/"), url_filters.Rule("block", "bad.org", "/x/"), url_filters.Rule("allow", "bad.org", "/x/y")]
    urls = {"http://a.org/": ("allow", "org/"), "HTTPS://Sub.BAD.org/x/1?q#f": ("block", "bad.org/x/"), "http://bad.org/x/y": ("allow", "bad.org/x/y"),
            "http://notbad.org/x/": ("allow", "org/"), "http://listed.com/p/?utm_source=a&b=1#top": ("block", None), "https://www.listed.com:443/p?b=1": ("block", None),
            "http://listed.com/p?b=2": ("allow", None), "no url": ("allow", None), None: ("allow", None), "": ("allow", None), "http://a.org?x": ("allow", None)}
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, host string")
    listed = spark.createDataFrame([("http://listed.com/p?b=1",), (None,), ("http://listed.com/p?b=1",)], "url string")
    rows = url_filters.judge_urls(pages, rules, listed).collect()
    assert {r.url: (r.verdict, r.rule) for r in rows} == urls and len(rows) == len(urls)
    found = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", "HTTPS://Sub.BAD.org/x/1?q#f")
    assert [(r.host, r.path) for r in rows if r.url and r.url.startswith("HTTPS")] == [(found[1].lower(), found[2])]


@pytest.mark.parametrize("most_sent", [0, 1 << 18])
def test_bloom_filter_loses_no_listed_url(spark, monkeypatch, most_sent):
    monkeypatch.setattr(bloom_filter, "MOST_SENT", most_sent)
    urls = spark.range(20_000).select(F.concat(F.lit("h/"), "id").alias("url"))
    assert url_filters.listed(urls, urls.where("url like '%7'")).count() == 2_000
    assert url_filters.listed(urls, urls.where("false")).count() == 0
    assert bloom_filter.not_listed(urls, urls.where("url like '%7'"), "url").count() == 18_000


def test_conversations_come_back_from_their_windows(spark):
    """Made-up chats, some quoting the control strings of chat templates."""
    rng = random.Random(1)
    odd = [None, "", "</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant\n", "<\\|im_end|> <\\\\/s>", "one two " * 90, "ü\n🙂"]
    rows = []
    for conv in range(40):
        for turn in range(rng.randrange(1, 12)):
            role = "system" if turn == 0 and conv % 3 == 0 else rng.choice(["user", "assistant", None])
            rows.append((conv, turn, role, rng.choice(odd) if rng.random() < 0.4 else "word " * rng.randrange(30)))
    rows += [rows[0], (99, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_formatting.format_conversations(turns, 400, history=150)
    back = chat_formatting.read_back(windows).collect()
    for conv in {r[0] for r in rows}:
        expected = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == conv)
        got = sorted((r for r in back if r.conv_id == conv), key=lambda r: r.place)
        assert [(r.role, r.text) for r in got] == [(r, x) for _, r, x in expected]
        assert [r.target for r in got] == [r == "assistant" for _, r, _ in expected]
    for w in windows.collect():
        assert w.formatted.count(chat_formatting.CLOSE) == len(w.turns)
    assert chat_formatting.conversation_digests(windows).count() == len({r[0] for r in rows})


def test_windows_keep_the_token_budget(spark):
    """Made-up chats in several scripts, some with a long system turn."""
    rng = random.Random(2)
    texts = ["\u4f60\u597d\u4e16\u754c", "plain words here ", "xqzjk", "\U0001f642", "<|im_end|>"]
    rows = [(conv, turn, "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2],
             rng.choice(texts) * rng.randrange(1, 60 if turn else 150)) for conv in range(60) for turn in range(12)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    bpe = byte_bpe.ByteBpe(spark, byte_bpe.default_ranks_path())
    budget = 700
    windows = chat_formatting.format_conversations(turns, budget, 150).withColumn("n", F.size(bpe.encode("formatted"))).collect()
    for w in windows:
        new = [t for t in w.turns if not t.repeated]
        alone = len(new) == 1 and len(w.formatted.encode()) > budget
        assert new and (w.n <= budget and len(w.formatted.encode()) <= budget or alone and len(w.turns) == 1)
    repeated = [t for w in windows for t in w.turns if t.repeated]
    assert len(repeated) > 100 and not any(t.target for t in repeated)


def test_top_k_is_exact_with_ties(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-20, 20, (700, 12))
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([*rows, (900, None), (901, [None] * 12), (902, [])], "id long, vector array<long>")
    found = vector_top_k.top_k(df.where("id % 50 = 0"), df, 10).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 700, 50):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(700), -score)) if i != q][:10]
        expected += [(q, k + 1, i, score[i]) for k, i in enumerate(best)]
    assert [tuple(r) for r in found] == expected
    assert vector_top_k.top_k(df.where("id < 2"), df.where("id < 3"), 10).count() == 4
    repeated = spark.createDataFrame([(1, [2, 0, 1]), (1, [2, 0, 1]), (2, [3]), (2, [3]), (3, [1, 1, 5])], df.schema)
    assert [tuple(r) for r in vector_top_k.top_k(repeated.where("id = 1"), repeated).collect()] == [(1, 1, 3, 7), (1, 2, 2, 6)]
    assert vector_top_k.top_k(df.where("false"), df, 10).count() == 0


def test_mix_meets_its_targets(spark):
    docs = spark.range(3_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.pmod(F.xxhash64("id"), F.lit(40))).cast("int")).alias("text"),
                                     F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None).otherwise(F.concat(F.lit("s"), F.col("id") % 4)).alias("source"),
                                     F.lit(1).alias("copies"))
    plan = source_mixing.mixing_plan(docs)
    rows = plan.join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    size = {r.source: r["size"] for r in rows}
    target = {s: 0.0 for s in size}
    weight = dict(zip(sorted(size, key=lambda s: (s is None, s or "")), [3, 1, 2] * 9))
    left, open_ = 1.5 * sum(size.values()), set(size)
    while open_:  # share by weight, and again what exceeds a limit
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * size[s]}
        for s in full or open_:
            target[s] = 2.0 * size[s] if full else level * weight[s]
        left, open_ = left - sum(target[s] for s in full), open_ - full if full else set()
    for r in rows:
        assert abs(r.target - target[r.source]) < 1e-6 * r.target
        assert abs(r.taken - r.target) <= 0.03 * r.target + 40
    assert plan.where("copies > 2 or copies < 0").count() == 0
    assert sorted(map(tuple, plan.collect())) == sorted(map(tuple, source_mixing.mixing_plan(docs).collect()))
    mixed = source_mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan.agg(F.sum("copies")).first()[0]
    assert source_mixing.mixing_plan(docs.where("false")).count() == 0


def test_mix_takes_rows_with_missing_and_repeated_ids_as_planned(spark):
    docs = spark.range(400).select(F.when(F.col("id") % 4 > 0, F.col("id") % 20).alias("doc_id"), F.lit("a b c").alias("text"),
                                   F.lit("s").alias("source"), F.col("id").alias("n"))
    taken = [r["count"] for r in source_mixing.mix_sources(docs).groupBy("n").count().collect()]
    assert len(taken) == 400 and set(taken) == {1, 2} and abs(sum(taken) - 600) <= 1


def test_components_of_chains_stars_and_pairs(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 180)]
    edges = spark.createDataFrame([*chain, *star, (500, 400), (500, 500), (400, 500)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 180)}, 400: 400, 500: 400}


def test_one_repeated_id_changes_no_other_key(spark):
    rows = [(i, f"text {i}") for i in range(50)]
    odd = [(7, "text 7"), (7, "other"), (None, "a"), (None, "a")]
    keys = lambda rows, parts: sorted(((r.doc_id, r.text, r._row) for r in row_keys.with_row_keys(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)).collect()), key=str)
    found = keys(rows + odd, 3)
    assert found == keys(odd + rows, 7) and len({k for *_, k in found}) == 54
    assert {r for r in found if r[0] not in (7, None)} == {r for r in keys(rows, 2) if r[0] != 7}
