"""Language identification: held-out accuracy, the filter's answers and odd rows."""

from __future__ import annotations

import random

import numpy as np

from staysight.llm import language_id

SCHEMA = "doc_id long, text string, lang string, score double"
# Made-up languages for the test, each with its own syllables and some shared ones.
SYLLABLES = {"aa": ["ka", "ti", "mo", "re"], "bb": ["schu", "gen", "re", "mo"], "cc": ["ção", "nho", "ti", "re"], "zh": ["天", "地", "人", "山", "水"]}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))) for _ in range(words))


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, lang, rng.randrange(5, 60)), lang, 0.0) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=800))]
    docs = spark.createDataFrame(rows, SCHEMA)
    known = language_id.learn(docs.where("doc_id < 400"))
    assert set(known.languages) == set(SYLLABLES)
    got = language_id.identify(docs.where("doc_id >= 400"), known).collect()
    assert all(0 <= r["score"] <= 1 for r in got)
    assert sum(r["lang_pred"] == rows[r["doc_id"]][2] for r in got) >= 392


def test_labels_of_other_rows_do_not_count(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, "aa" if i % 2 else "bb", 30), "aa" if i % 2 else "bb", 0.0) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    known = language_id.learn(docs)
    shuffled = docs.selectExpr("doc_id", "text", "'bb' AS lang", "score")
    assert language_id.identify(docs, known).exceptAll(language_id.identify(shuffled, known)).isEmpty()


def test_filter_returns_all_languages_of_an_ngram():
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 1 << 63, 4000, np.uint64)
    owners = rng.integers(0, 11, 4000)
    known = language_id.build_filter([f"l{k}" for k in range(11)], np.concatenate([keys, keys]), np.concatenate([owners, (owners + 1) % 11]))
    found = np.bitwise_and.reduce([known.slots[s] for s in language_id._probes(keys, len(known.slots))])
    bits = np.unpackbits(found, axis=1, bitorder="little")
    assert bits[np.arange(4000), owners].all() and bits[np.arange(4000), (owners + 1) % 11].all()
    assert (bits.sum() - 8000) / (4000 * 9) < 0.1  # chance hits


def test_odd_rows(spark):
    rng = random.Random(10)
    rows = [(i, sentence(rng, "aa", 20), "aa", 0.0) for i in range(30)]
    odd = [(None, None, None, None), (1, "", "aa", 0.0), (2, " 12 !? ", "aa", 0.0), (None, "ka ti", None, 0.0), (3, "ΩΩΩ", "aa", 0.0), (3, "ΩΩΩ", "aa", 0.0)]
    odd.append((4, "kati more " * 300_000, None, 0.0))
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    got = language_id.identify(spark.createDataFrame(odd, SCHEMA), language_id.learn(docs)).collect()
    assert sorted((r["doc_id"] or 0, r["lang_pred"]) for r in got) == [(0, "aa"), (0, "und"), (1, "und"), (2, "und"), (3, "aa"), (3, "aa"), (4, "aa")]
    nothing = language_id.learn(docs.limit(0))
    assert {(r["lang_pred"], r["score"]) for r in language_id.identify(docs, nothing).collect()} == {("und", 0.0)}
    assert language_id.identify(docs.limit(0), nothing).count() == 0
