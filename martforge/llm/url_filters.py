"""Judges URLs by host and path rules and by a list of blocked URLs.

The list may be far larger than memory. Its canonical URLs are put into a blocked Bloom filter:
a URL whose bits are not all set is certainly not listed. The few others are looked up in the list
by an exact hash join, which removes the false positives. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.bloom_filter import maybe_listed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that only tell where a visitor came from.
TRACKING = r"^(utm_[a-z]*|ref|gclid|fbclid)="


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased;
    empty for null and without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for URLs of the same page: without scheme, ``www.``, default port, fragment,
    tracking parameters and closing slash, and with the other parameters in order."""
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^www\.", ""), r":(80|443)?$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~F.rlike(p, F.lit(TRACKING))))
    query = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), query))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest of ``rules`` (verdict, rule) that fits, or null. A rule fits its host and all
    subdomains if the path starts with the rule's path."""
    longest = sorted(rules, key=lambda r: -len(r.host + r.path))
    return F.coalesce(*[
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(r.verdict).alias("verdict"), F.lit(r.host + r.path).alias("rule")))
        for r in longest], F.lit(None).cast("struct<verdict:string,rule:string>"))


def listed(urls: DataFrame, url_list: DataFrame) -> DataFrame:
    """The distinct ``url`` values of ``urls`` that are in ``url_list`` (column ``url``; both canonical)."""
    url_list = url_list.select("url").where("url is not null").distinct()
    return maybe_listed(urls.select("url"), url_list, "url").distinct().join(url_list, "url", "left_semi")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url_list: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (that of the longest fitting rule, or null) and
    ``verdict``: the rule's, or else ``block`` for URLs in ``url_list`` and ``allow`` for all others.

    Null and malformed URLs fit no rule and are allowed. Columns of ``pages`` with the names of
    new columns are replaced.
    """
    made = ["host", "path", "rule", "verdict"]
    pages = pages.select(*[pages[c] for c in pages.columns if c not in made or c == url_col])
    url = F.col(f"`{url_col}`")
    found = listed(pages.select(canonical_url(url).alias("url")), url_list.select(canonical_url(F.col("url")).alias("url")))
    judged = pages.withColumns({"host": host_of(url), "path": path_of(url)})
    judged = judged.withColumns({"_rule": rule_for(F.col("host"), F.col("path"), rules), "_url": canonical_url(url)})
    method = F.when(F.col("_listed").isNotNull(), "block").otherwise("allow")
    return (judged.join(found.select(F.col("url").alias("_listed")), F.col("_url") == F.col("_listed"), "left")
            .withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", method)})
            .drop("_rule", "_url", "_listed"))
