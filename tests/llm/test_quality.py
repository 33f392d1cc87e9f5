"""Quality measures against plain Python, and the verdict on unusual documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from staysight.llm import quality

SCHEMA = "doc_id long, lang string, text string, kept int, words string"


def brute(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_match_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "é ü x\x1cy", "a\n a\na\n\na", "# * <b> & 100%|$", "one two three four five " * 3]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "D\t"]) for _ in range(rng.randrange(60))) for _ in range(40)]
    texts.append("long words " * 50_000)
    docs = spark.createDataFrame([(i, "en" if i % 3 else None, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)
    rows = quality.judge(docs).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        want = brute(text)
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert row["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (row["base_failed"] and row["kept"])


def test_documents_unlike_their_language_go_and_short_ones_stay(spark):
    rng = random.Random(4)
    usual = [f"w{chr(97 + k)}rd" for k in range(20)]
    docs = [(i, "en", " ".join(rng.choices(usual, k=200)), 1, "x") for i in range(200)]
    docs.append((900, "en", " ".join(f"{rng.randrange(10**6)}" for _ in range(200)), 1, "x"))
    docs.append((901, "en", " ".join(f"{rng.randrange(10**6)}" for _ in range(20)), 1, "x"))
    judged = {r["doc_id"]: r["kept"] for r in quality.judge(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert not judged[900] and judged[901]
    assert sum(judged[i] for i in range(200)) == 200


def test_common_words_are_counted_over_all_documents(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(2000)]  # none reaches 0.2% of all words
    texts = [" ".join(rng.choices(words, weights=range(3000, 5000), k=300)) for _ in range(300)]
    docs = [(i, "en" if i % 2 else "de", t, 1, "x") for i, t in enumerate(texts)]
    want = {}
    for lang, part in (("de", texts[::2]), ("en", texts[1::2])):
        counts = Counter(" ".join(part).encode().split())
        want[lang] = sorted(counts, key=lambda w: (-counts[w], w))[: quality.COMMON_WORDS]
    for parts in (1, 7):
        assert quality.common_words(spark.createDataFrame(docs, SCHEMA).repartition(parts)) == want


def test_distance_and_empty_table(spark):
    assert quality.js_distance(np.array([1.0, 0.0]), np.array([0.0, 5.0])) == pytest.approx(1.0)
    assert quality.js_distance(np.array([1.0, 3.0]), np.array([2.0, 6.0])) == pytest.approx(0.0)
    assert quality.judge(spark.createDataFrame([], SCHEMA)).count() == 0
