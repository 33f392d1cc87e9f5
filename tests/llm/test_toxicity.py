"""Toxicity: accuracy on documents that training has not seen, and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from staysight.llm.toxicity import toxicity, train

PLAIN = [a + b + "er" for a in ("gar", "win", "lam", "tor", "bel", "sun") for b in "abcdefgh"]
#: Made-up words that stand for insults.
RUDE = ["zorgh", "quax", "vlimp", "brukk", "skrond"]
LABELS = "doc_id long, toxic int"


def made_up(n: int) -> list[tuple[int, str, int]]:
    rng, rows = random.Random(7), []
    for i in range(n):
        words = rng.choices(PLAIN, k=rng.randrange(20, 120))
        if toxic := i % 4 == 0:
            for _ in range(6):
                words.insert(rng.randrange(len(words)), rng.choice(RUDE))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_unseen_documents_are_told_apart(spark):
    rows = made_up(800)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.where("doc_id < 500").select("doc_id", "toxic").union(spark.createDataFrame([(None, 1), (3, None)], LABELS))
    scored = docs.where("doc_id >= 500").withColumn("score", toxicity(F.col("text"), train(docs, labels))).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    right = sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in scored)
    assert right >= 0.95 * len(scored)


def test_empty_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words"), (3, "some words"), (None, "x " * 100_000)], "doc_id long, text string")
    for labels in ([], [(3, 1)], [(1, 0), (2, 1), (3, 0)]):
        model = train(docs, spark.createDataFrame(labels, LABELS))
        assert all(r[0] < 0.5 for r in docs.select(toxicity(F.col("text"), model)).collect())
    assert docs.limit(0).select(toxicity(F.col("text"), model)).count() == 0


def test_inflected_words_and_scripts_without_spaces(spark):
    rng, rows = random.Random(8), []
    endings = ["a", "er", "lich", "keit", "ung", "o", "est", "ier"]
    for i in range(1200):
        toxic, unspaced = i % 4 == 0, i % 3 == 0
        if unspaced:  # random characters; the two at the end of the list stand for an insult
            parts = ["".join(chr(0x4E00 + rng.randrange(300)) for _ in range(12)) for _ in range(12)]
            parts = [p + "龘龙" * toxic * (k % 2) for k, p in enumerate(parts)]
            text = "".join(parts)
        else:  # made-up words: ordinary ones begin like the insult "garbomp..." too
            parts = [rng.choice(["garb", "garban", "garbel", "winter", "lamp"]) + rng.choice(endings) for _ in range(80)]
            for _ in range(4 * toxic):
                parts.insert(rng.randrange(len(parts)), "garbomp" + rng.choice(endings) + rng.choice(endings))
            text = " ".join(parts)
        rows.append((i, text, int(toxic), unspaced))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, unspaced boolean")
    model = train(docs, docs.where("doc_id < 800").select("doc_id", "toxic"))
    scored = docs.where("doc_id >= 800").withColumn("score", toxicity(F.col("text"), model)).collect()
    for unspaced in (False, True):
        own = [r for r in scored if r["unspaced"] == unspaced]
        assert sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in own) >= 0.95 * len(own)
