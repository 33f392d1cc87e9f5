"""Revisit resolution against a brute-force as-of search, and its odd rows. All records are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from staysight.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, type string, url string, s long, status int, digest string, headers map<string,string>, r string"


def frame(spark, rows):
    return spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA).withColumn("fetched_at", F.timestamp_seconds("s"))


def test_matches_a_brute_force_search(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        kind = rng.choice(["response", "revisit", "revisit"])
        url = "http://hot.test/" if rng.random() < 0.4 else f"http://h{rng.randrange(9)}.test/"
        rows.append((i, kind, url, rng.randrange(60), 200, None, {"ETag": rng.choice("ab")}))
    got = {r["record_id"]: (r["response_id"], r["outcome"]) for r in resolve_revisits(frame(spark, rows), spans=7).collect()}
    want = {}
    for i, kind, url, at, _, _, headers in rows:
        if kind == "revisit":
            earlier = [(r[3], r[0], r[6]) for r in rows if r[1] == "response" and r[2] == url and r[3] < at]
            _, found, old = max(earlier, key=lambda e: e[:2], default=(0, None, None))
            want[i] = found, "missing" if found is None else "merged" if old == headers else "changed"
    assert got == want


def test_headers_merge_and_odd_rows_are_missing(spark):
    rows = [
        (1, "response", "HTTP://A.test:80", 10, 200, "d", {"Content-Type": "text/html", "Date": "old", "ETag": '"x"'}),
        (2, "revisit", "http://a.test/#part", 20, 304, None, {"date": "new", "etag": 'W/"x"', "Content-Length": "0"}),
        (3, "revisit", None, 20, 304, None, None),
        (4, "revisit", "http://a.test/", None, 304, None, {}),
        (5, "revisit", "http://a.test/", 30, 304, None, None),
        (6, "metadata", "http://a.test/", 30, None, None, None),
    ]
    got = {r["record_id"]: r for r in resolve_revisits(frame(spark, rows)).collect()}
    assert {k: r["outcome"] for k, r in got.items()} == {2: "merged", 3: "missing", 4: "missing", 5: "merged"}
    assert got[2]["headers"] == {"content-type": "text/html", "date": "new", "etag": 'W/"x"'} and got[2]["status"] == 200
    assert got[5]["headers"] == {"content-type": "text/html", "date": "old", "etag": '"x"'}
    assert resolve_revisits(frame(spark, [])).count() == 0


def test_canonical_urls(spark):
    given = ["HTTPS://A.test:443?Q=1", "http://a.test:8080/P#f", "plain", None]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in given], "u string").select(canonical_url(F.col("u"))).collect()]
    assert got == ["https://a.test/?Q=1", "http://a.test:8080/P", "plain", None]
