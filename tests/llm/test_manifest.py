"""The Merkle manifest against a plain Python version."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from staysight.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree int, proof_note string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_leaf(row: tuple) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def brute_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            run = nodes[a // 16 * 16 : a // 16 * 16 + 16]
            proofs[i].append(("".join(run[: a % 16]), "".join(run[a % 16 + 1 :])))
            at[i] = a // 16
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def brute(rows: list[tuple]) -> dict[int, tuple]:
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        by_source[row[1]].append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [brute_tree([brute_leaf(r) for r in by_source[s]]) for s in order]
    root, upper = brute_tree([top for top, _ in trees])
    return {
        row[0]: (brute_leaf(row), top, root, proof + above)
        for source, (top, proofs), above in zip(order, trees, upper)
        for row, proof in zip(by_source[source], proofs)
    }


def built(spark, rows: list[tuple]) -> list:
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return manifest.build(docs.select("*", manifest.leaf_digest().alias("leaf"))).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()


@pytest.mark.parametrize("spread", [1, 1 << 40])
def test_manifest_equals_plain_python(spark, spread):
    rng = random.Random(11)
    sizes = {None: 3, "": 1, "one": 1, "é": 16, "z": 17, "hot": 600, **{f"s{k}": 2 for k in range(20)}}
    ids = rng.sample(range(-2000, 2000), sum(sizes.values()))
    sources = [s for s, n in sizes.items() for _ in range(n)]
    texts = [None, "", "A\nb", "ü" * 1000]
    rows = [(i * spread, s, rng.choice([None, "en"]), rng.choice([None, 5]), rng.choice(texts), 1, "x") for i, s in zip(ids, sources)]
    want = brute(rows)
    got = built(spark, rows)
    assert len(got) == len(rows)
    for row in got:
        proof = [(sides["left"], sides["right"]) for sides in row["proof"]]
        assert (row["leaf"], row["subroot"], row["root"], proof) == want[row["doc_id"]]
        assert row["folded"] == row["root"] and row["tree"] == 1


def test_changed_and_repeated_rows(spark):
    rows = [(i, "a", "en", 1, f"text {i}", 1, "x") for i in range(40)]
    rows += [rows[5], (6, "a", "en", 1, "another text", 1, "x"), (None, "a", "en", 1, "no id", 1, "x"), (None, None, None, None, None, None, None)]
    got = built(spark, rows)
    assert len(got) == len(rows)
    fits = {(r["doc_id"], r["text"]): r["folded"] == r["root"] for r in got}
    assert fits[5, "text 5"] and fits[6, "text 6"] != fits[6, "another text"]
    assert {(r["root"], r["folded"]) for r in got if r["doc_id"] is None} == {(None, None)}
    assert all(fits[i, f"text {i}"] for i in range(40) if i != 6)


def test_empty_table_and_single_document(spark):
    assert built(spark, []) == []
    (row,) = built(spark, [(7, None, None, None, "t", 1, "x")])
    assert row["root"] == row["subroot"] == row["leaf"] == row["folded"] and row["proof"] == []
    (row,) = built(spark, [(None, None, None, None, "t", 1, "x")])
    assert row["root"] is None and row["folded"] is None
