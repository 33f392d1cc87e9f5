"""Packing: exact places, no gaps, and few sequences."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from staysight.llm.packing import _WordIds, pack_texts, plan_sequences


def lower_bound(counts, size):
    return -(-sum(k * v for k, v in counts.items()) // size)


def check_plan(counts, size):
    runs = plan_sequences(counts, size)
    bins, ranks = {}, {}
    for length, first, n, sequence, offset in runs:
        ranks.setdefault(length, []).extend(range(first, first + n))
        for i in range(n):
            bins.setdefault(sequence + i, []).append((offset, length))
    assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(v)) for k, v in counts.items()}
    for parts in bins.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    return len(bins)


def brute_force(items, size):
    best = len(items)

    def go(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for k in {r: k for k, r in enumerate(rooms) if r >= items[i]}.values():
            go(i + 1, rooms[:k] + [rooms[k] - items[i]] + rooms[k + 1 :])
        go(i + 1, rooms + [size - items[i]])

    items = sorted(items, reverse=True)
    go(0, [])
    return best


def test_plans_are_gapless_and_near_the_optimum():
    rng = random.Random(5)
    worse = 0
    for _ in range(150):
        items = [rng.randint(1, 20) for _ in range(rng.randint(1, 9))]
        counts = {k: items.count(k) for k in set(items)}
        made, best = check_plan(counts, 20), brute_force(items, 20)
        assert made <= best + 1
        worse += made > best
    assert worse <= 8


def test_large_plan_meets_the_lower_bound():
    rng = random.Random(6)
    lengths = [min(4096, int(rng.expovariate(1 / 700)) + 1) for _ in range(60_000)]
    counts = {k: lengths.count(k) for k in set(lengths)}
    assert check_plan(counts, 4096) <= 1.001 * lower_bound(counts, 4096) + 1
    assert plan_sequences({}, 4096) == []


def test_texts_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "  \n ", "Some words, in 2 lines.\nAnd ÉCOLE isn't é <|endoftext|> it is wide \x1f x", "long " * 60, "a", "a", "x" * 500]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(5, "a", 7), (None, "b", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    got = pack_texts(docs, path, 16).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for i, text, _ in rows[:8]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = got[got["doc_id"] == i].drop_duplicates("piece").sort_values("piece")
        want = [ids[k : k + 16] for k in range(0, len(ids), 16)]
        assert own["start"].tolist() == list(range(0, len(ids), 16))
        assert own["length"].tolist() == [len(p) for p in want]
        assert own["ids_crc32"].tolist() == [zlib.crc32(np.array(p, "<u4").tobytes()) for p in want]
    assert (got["doc_id"] == 5).sum() == 2 and got["doc_id"].isna().sum() == 1
    for _, own in got.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].sum() <= 16
    assert pack_texts(docs.limit(0), path, 16).count() == 0


def test_remembered_words_give_the_ids_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words, rng = _WordIds(path), random.Random(16)
    letters = [*"abAB'sSTéÉßİΣσς.,!?<|>_-1²½ªº\u0301\u00ad ", "<|endoftext|>", "'LL", "\x1c"]
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randrange(1, 9)))
        ids = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert words.of(text) == np.array(ids, "<u4").tobytes(), text
