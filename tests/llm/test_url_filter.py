"""URL filtering: rules against plain Python, the models against a brute-force version, odd rows."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staysight.llm import url_filter

URLS = [
    "http://www.example.com/en/a",
    "http://example.com/en/b",
    "http://EXAMPLE.com/de/b?x=://y/en/",
    "https://a.net/es/c#f",
    "https://a.net/fr",
    "https://b.org/fr/d",
    "http://notexample.com/en/",
    "http://example.com",
    "no scheme com/",
    "",
    None,
    None,
]


def brute_rule(url: str | None) -> tuple[str, str, str | None]:
    head, mark, rest = (url or "").partition("://")
    if not mark:
        return "", "", None
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [r for _, r in url_filter.RULES if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_rules_match_plain_python_and_odd_rows_have_a_verdict(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").withColumns({"score": F.lit("own"), "host": F.lit(1)})
    rows = url_filter.judge(pages).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"]) for r in rows] == [brute_rule(u) for u in URLS]
    verdicts = dict((rule, verdict) for verdict, rule in url_filter.RULES)
    assert all(r["verdict"] == verdicts.get(r["rule"], r["verdict"]) and r["verdict"] in ("allow", "block") for r in rows)


def test_empty_table_stays_empty(spark):
    assert url_filter.judge(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_model_matches_brute_force(spark):
    examples = [("abba.com/a", "allow"), ("abab.com/b", "allow"), ("cccc.net/c", "block"), ("cacc.net/", "block"), ("cc.net", "block")]
    counts = {v: Counter() for v in ("allow", "block")}
    for url, verdict in examples:
        counts[verdict].update(zip("^^" + url, "^" + url, url))

    def log_p(v: str, a: str, b: str, c: str) -> float:
        def seen(keep) -> int:
            return sum(n for t, n in counts[v].items() if keep(t))

        none = (seen(lambda t: t[2] == c) + 1) / (seen(lambda t: True) + url_filter.SIZE)
        one = (seen(lambda t: t[1:] == (b, c)) + 4 * none) / (seen(lambda t: t[1] == b) + 4)
        return math.log((counts[v][a, b, c] + 4 * one) / (seen(lambda t: t[:2] == (a, b)) + 4))

    model = url_filter.train(spark.createDataFrame(examples, "url string, verdict string"))
    asked = ["abba.net", "ccc.com/a", "z"]
    got = {r["url"]: r["score"] for r in url_filter.score(spark.createDataFrame([(u,) for u in asked], "url string"), model).collect()}
    for url in asked:
        triples = list(zip("^^" + url, "^" + url, url))
        assert got[url] == pytest.approx(sum(log_p("allow", *t) - log_p("block", *t) for t in triples) / len(triples))
