"""Repeated byte strings against a brute-force search."""

from __future__ import annotations

import hashlib
import random
from functools import partial

import numpy as np

from staysight.llm import repeats
from staysight.llm.blocks import in_blocks


def brute_force(docs):
    first = {}
    for doc_id, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            w = data[i : i + 50]
            first[w] = min(first.get(w, doc_id), doc_id)
    out = []
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < doc_id:
                gone[i : i + 50] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out.append((doc_id, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def texts(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abé ") for _ in range(rng.randint(1, 9)))
    shared = ["".join(word() for _ in range(30)) for _ in range(6)]
    docs = [None, "", "short", "a" * 49, "a" * 50, "a" * 300, "b" + "a" * 120, shared[0], shared[0]]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 6)):
            text = rng.choice(shared) if rng.random() < 0.6 else "".join(word() for _ in range(12))
            a, b = sorted(rng.sample(range(len(text) + 1), 2)) if rng.random() < 0.5 else (0, len(text))
            parts.append(text[a:b])
        docs.append("".join(parts))
    rng.shuffle(docs)
    return list(enumerate(docs))


def test_owner_of_every_string():
    for seed in range(4):
        docs = [(i, t or "") for i, t in texts(seed)]
        first = {}
        for i, t in docs:
            data = t.encode()
            for k in range(len(data) - 49):
                first.setdefault(data[k : k + 50], i)
        got = repeats.earliest_owner([t.encode() for _, t in docs], np.array([i for i, _ in docs]))
        for (_, t), own in zip(docs, got):
            data = t.encode()
            assert own.tolist() == [first[data[k : k + 50]] for k in range(len(data) - 49)]


def test_groups_by_anchor_find_the_same_owners():
    rng = random.Random(14)
    grams = [bytes(rng.choices(b"xyz", k=repeats.GRAM)) for _ in range(7)]
    anchors = np.array([rng.randrange(32) for _ in range(90)])
    parts = [bytes(rng.choices(b"ab", k=a)) + rng.choice(grams) + bytes(rng.choices(b"ab", k=40)) for a in anchors.tolist()]
    parts[40:50], anchors[40:50] = parts[:10], anchors[:10]
    owners = rng.sample(range(1000), 90)
    whole = repeats.earliest_owner(parts, np.array(owners))
    groups = list(repeats.by_anchor(parts, anchors, 500))
    assert sorted(np.concatenate(groups).tolist()) == list(range(90)) and len(groups) > 3
    for group in groups:
        found = repeats.earliest_owner([parts[i] for i in group], np.array(owners)[group])
        assert all(np.array_equal(whole[i], own) for i, own in zip(group, found))


def test_digests_equal_brute_force(spark, monkeypatch):
    docs = texts(9)
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, block string")
    for chars in (8_000_000, 900):
        monkeypatch.setattr(repeats, "in_blocks", partial(in_blocks, chars=chars))
        assert sorted(map(tuple, repeats.digest_kept(frame).collect())) == brute_force(docs)
    assert repeats.digest_kept(frame.limit(0)).count() == 0
    again = repeats.digest_kept(spark.createDataFrame([(5, "z" * 60), (5, "z" * 60), (None, "z" * 60)], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in again) == [(0, 60), (5, 0), (5, 0)]


def test_removal_keeps_other_columns(spark):
    shared = "é" * 40 + "shared passage " * 9
    rows = [(1, "one " + shared, None, 2**60 + 1), (2, "two " + shared + "end", "x", None), (3, None, "y", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, block long")
    got = sorted(map(tuple, repeats.remove_repeats(docs, 100).collect()))
    assert got == [rows[0], (2, "twoend", "x", None), rows[2]]


def test_a_task_holds_two_million_characters_at_most(spark):
    docs = spark.range(36).selectExpr("id AS doc_id", "repeat('ab cd ', 16000) AS text")  # made-up texts, 3.5 million characters
    blocks, _ = repeats.repeated_spans(docs)
    assert blocks.select("block").distinct().count() == 2
