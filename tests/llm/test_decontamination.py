"""Benchmark search: alignment against a full table, planted passages with edits, odd rows."""

from __future__ import annotations

import random
import tracemalloc

from staysight.llm import decontamination
from staysight.llm.decontamination import PassageIndex, drop_contaminated, edits_within, find_passages

DOCS, ITEMS = "doc_id long, text string, item_id string, edits string", "item_id long, text string"
LETTERS = "abcdefghijklmnopqrstuvwxyz "


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(LETTERS[:26], k=rng.randrange(2, 9))) for _ in range(n))


def fewest_edits(segment: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(segment, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_banded_alignment_matches_a_full_table():
    rng = random.Random(1)
    for _ in range(200):
        segment, text = (bytes(rng.choices(b"ab", k=n)) for n in (rng.randrange(1, 12), rng.randrange(0, 16)))
        want = fewest_edits(segment, text)
        assert edits_within(segment, text, 12, -12, 28) == want
        assert edits_within(segment, text, want, -12, 28) == want
        assert want == 0 or edits_within(segment, text, want - 1, -12, 28) is None


def test_finds_edited_passages_and_leaves_clean_documents(spark):
    rng = random.Random(2)
    items = [(i, words(rng, 40)) for i in range(30)] + [(98, None), (99, "short"), (100, "")]
    docs, want = [], set()
    for i in range(120):
        text = words(rng, 200)
        if i % 3 == 0:
            item, passage = rng.choice(items[:30])
            start = rng.randrange(0, len(passage) - 155)
            part = list(passage[start : start + 155])  # holds a whole segment wherever it starts
            for at in rng.sample(range(len(part)), 2):
                part[at] = rng.choice(["", "q", part[at] + "z"])
            place = rng.randrange(len(text))
            text = text[:place] + " " + "".join(part).upper().replace(" ", "\n ") + " " + text[place:]
            want.add((i, item))
        docs.append((i, text, "own", "own"))
    odd = [(500, None, "", ""), (501, "", "", ""), (None, items[0][1], "", ""), (502, items[1][1], "", ""), (502, items[1][1], "", "")]
    docs, benchmark = spark.createDataFrame(docs + odd, DOCS), spark.createDataFrame(items, ITEMS)
    found = [(r["doc_id"], r["item_id"]) for r in find_passages(docs, benchmark).collect()]
    assert sorted(found, key=str) == sorted([*want, (None, 0), (502, 1), (502, 1)], key=str)
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(120) if i % 3} | {500, 501}


def test_finds_short_excerpts_wherever_they_start():
    rng = random.Random(3)
    items = [(i, words(rng, 40)) for i in range(10)]
    index = PassageIndex(items)
    for size in (13, 15, 20):
        texts, want = [], []
        for item, text in items:
            own = text.split()
            for start in range(len(own) - size + 1):
                texts.append(f"{words(rng, 20)} {' '.join(own[start : start + size])} {words(rng, 20)}")
                want.append(item)
        found = {(number, item) for number, item, _ in index.search_all(texts)}
        assert found == set(enumerate(want))


def test_long_runs_of_one_character_stay_small():
    """Ruled lines and blanks to fill in repeat the same few q-grams at every place."""
    rng = random.Random(4)
    gap, plain = "Name: " + "_" * 120 + " of the pupil", words(rng, 40)
    index = PassageIndex([(1, gap), (2, plain), (3, "_" * 60 + "=" + "_" * 60)])
    long_run = words(rng, 30) + " " + "_" * 1_000_000 + " " + plain
    tracemalloc.start()
    found = {(number, item) for number, item, _ in index.search_all([words(rng, 50), long_run, plain, "_" * 30])}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == {(1, 1), (1, 2), (1, 3), (2, 2)} and peak < 500_000_000


def test_slices_find_what_one_pass_finds(monkeypatch):
    rng = random.Random(5)
    items = [(i, words(rng, 40)) for i in range(20)]
    texts = [words(rng, 30) + " " + rng.choice(items)[1][rng.randrange(60) :] + " " + words(rng, 30) for _ in range(60)]
    whole = set(PassageIndex(items).search_all(texts))
    monkeypatch.setattr(decontamination, "SLICE_HITS", 50)
    assert {(n, i) for n, i, _ in PassageIndex(items).search_all(texts)} == {(n, i) for n, i, _ in whole}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "some text", "", "")], DOCS), spark.createDataFrame([], ITEMS)
    assert find_passages(docs, items).count() == 0 and drop_contaminated(docs, items).count() == 1
    assert find_passages(docs.limit(0), spark.createDataFrame([(1, "a benchmark item of some length")], ITEMS)).count() == 0
