"""The bigram model: exact base columns, counts kept by the filter, and better held-out scores."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from staysight.llm import language_model as lm


def test_filter_returns_the_levels_put_in():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 1 << 40, 20_000, np.uint64))
    counts = rng.geometric(0.02, len(keys)) * (rng.random(len(keys)) < 0.5)
    known = lm.levels(np.minimum(counts, rng.integers(0, 3, len(keys))))
    data = lm.build_filter(keys, known, lm.levels(counts))
    found = lm.read_filter(data, np.array([0]), np.array([8 * len(data)]), keys, np.zeros(len(keys), int), known)
    assert (found >= lm.levels(counts)).all()
    assert (found > lm.levels(counts)).mean() < 0.01


def test_scores(spark):
    rng = random.Random(2)
    follow = {w: [rng.randrange(200) for _ in range(4)] for w in range(200)}
    texts = [None, "", "Alone", "new words only"]
    for _ in range(300):
        word, words = rng.randrange(200), []
        for _ in range(40):
            words.append(f"W{word}é")
            word = rng.choice(follow[word])
        texts.append(" ".join(words))
    rows = [(i, t, i % 5 != 1) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, learn boolean, block int")
    got = {r["doc_id"]: r for r in lm.score(frame).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), 0] for i, t, _ in rows}
    seen = Counter(w for i, _, learn in rows if learn for w in tokens[i])
    total, kinds = sum(seen.values()), len(seen)
    for i, _, learn in rows:
        row = got[i]
        assert (row["learn"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (learn, len(tokens[i]), sum(seen[w] > 0 for w in tokens[i]), total)
        assert math.isclose(row["base_score"], sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens[i]), rel_tol=1e-9)
    held = [got[i] for i, _, learn in rows if not learn and i > 4]
    assert sum(r["score"] for r in held) > 0.8 * sum(r["base_score"] for r in held)
    assert lm.score(frame.limit(0)).count() == 0
    assert all(r["score"] == 0 for r in lm.score(frame.withColumn("learn", frame["learn"] & False)).collect())


def test_packed_numbers_come_back():
    rng = np.random.default_rng(3)
    keys = [np.unique(rng.integers(0, 1 << 64, n, np.uint64)) for n in (0, 1, 500)] + [np.array([0, 2**64 - 1], np.uint64)]
    assert (lm.unpack_keys(map(lm.pack_keys, keys)) == np.concatenate(keys)).all()
    counts = [rng.integers(0, 1 << 32, n, np.uint32) for n in (3, 0, 70)]
    assert (lm.unpack_counts(map(lm.pack_counts, counts), "<u4") == np.concatenate(counts)).all()
