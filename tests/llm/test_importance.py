"""Importance resampling against a plain Python version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from staysight.llm import importance

SCHEMA = "doc_id long, text string, rank int, before string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(x.encode()) % importance.BUCKETS for x in words + pairs]


def brute_draw(docs: dict[int, str | None], target: list[str | None]) -> dict[int, tuple]:
    found = {i: brute_features(text) for i, text in docs.items()}
    corpus, wanted = Counter(), Counter()
    for _, buckets in found.values():
        corpus.update(buckets)
    for text in target:
        wanted.update(brute_features(text)[1])
    sizes = [sum(x.values()) + importance.BUCKETS for x in (corpus, wanted)]
    rows = {}
    for i, (_, buckets) in found.items():
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * sizes[0] / ((corpus[b] + 1) * sizes[1]))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((i for i in rows if found[i][0] >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(fit[: 25 * len(fit) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row) for i, row in rows.items()}


def test_draw_equals_plain_python(spark):
    rng = random.Random(6)
    words = ["a", "B", "Été", "x9", "don't", "語", "ÀB", "\x85", "\xa0", "_"] + [f"w{k}" for k in range(50)]
    texts = [None, "", " \n.", "one", "語" * 5000 + " end", "-".join(f"k{k}" for k in range(9000)), "é" * 3_000_000]
    texts += [" ".join(rng.choices(words, k=rng.randrange(60))) + rng.choice(["", ".", "\n"]) for _ in range(200)]
    target = [None, "w1 w2 w3 B b a", "w1 w2, w4"]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    drawn = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    got = {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in drawn.collect()}
    assert got == brute_draw(dict(enumerate(texts)), target)


def test_chunks_do_not_change_features(monkeypatch):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["ab", "c", "", "éé", "d" * 1500], k=rng.randrange(40))) for _ in range(50)]
    for size in (1, 7, 64, 5000):
        monkeypatch.setattr(importance, "CHUNK", size)
        found = {k: [] for k in range(len(texts))}
        for _, owners, buckets in importance.features(texts):
            for owner, bucket in zip(owners.tolist(), buckets.tolist()):
                found[owner].append(bucket)
        assert all(sorted(found[k]) == sorted(brute_features(t)[1]) for k, t in enumerate(texts))


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{k}" for k in range(30))
    target = spark.createDataFrame([("w1 w2",)], "text string")
    docs = spark.createDataFrame([(None, text, 1, "x")] * 3 + [(5, text, 1, "x")] * 4, SCHEMA)
    rows = importance.resample(docs, target, percent=50).collect()
    assert [r["rank"] for r in rows if r["doc_id"] is None] == [None] * 3
    assert sorted(r["rank"] or 0 for r in rows if r["doc_id"] == 5) == [0, 0, 1, 2]
    assert importance.resample(docs.limit(0), target).count() == 0
    assert importance.resample(docs, target.limit(0)).count() == 7
