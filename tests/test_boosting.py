"""Boosted trees with early stopping, and boosted stumps against a plain version."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from staysight.operators import metrics, stumps
from staysight.session import cut_lineage


@pytest.fixture(scope="module")
def rows(spark):
    table = spark.range(0, 3000, 1, 2).select("id", *[F.rand(k).alias(f"x{k}") for k in range(4)])
    table = table.withColumn("label", (F.rand(9) < F.col("x1") * F.col("x2") * 0.6).cast("int"))
    return cut_lineage(VectorAssembler(inputCols=[f"x{k}" for k in range(4)], outputCol="features").transform(table))


def brute_stumps(codes: np.ndarray, labels: np.ndarray, rounds: int, rate: float) -> np.ndarray:
    sign = np.where(labels == 1, 1, -1)
    margin = np.zeros(len(labels))
    for _ in range(rounds):
        weight = np.exp(-sign * margin) * np.where(labels == 1, 1, labels.sum() / (1 - labels).sum())
        best = (2.0, None)
        for side in (1, -1):
            for column in range(codes.shape[1]):
                for step in range(256):
                    vote = np.where(codes[:, column] > step, side, -side)
                    error = round(weight[vote != sign].sum() / weight.sum(), 12)
                    best = min(best, (error, (side, column, step)), key=lambda x: x[0])
        error, (side, column, step) = best
        margin += rate * 0.5 * math.log((1 - error) / error) * np.where(codes[:, column] > step, side, -side)
    return margin


def test_stumps_equal_plain_boosting(spark):
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 6, (300, 3)).astype(np.uint8)
    labels = (rng.random(300) < codes[:, 1] / 12).astype(int)
    table = [(i, int(y), c.tobytes()) for i, (y, c) in enumerate(zip(labels, codes))]
    train = spark.createDataFrame(table, "encounter_id long, label int, codes binary").repartition(3)
    model = stumps.boost_stumps(train, 3, rounds=6, rate=0.5, undersample=False)
    _, got = stumps.margins([row[2] for row in table], model)
    assert np.allclose(got, brute_stumps(codes, labels, 6, 0.5))


def test_draws_are_exact_and_differ():
    for size, wanted in ((1, 1), (7, 3), (1000, 120)):
        seen = set()
        for seed in range(20):
            factor, shift = stumps._draw(size, seed)
            drawn = frozenset(p for p in range(size) if (p * factor + shift) % size < wanted)
            assert len(drawn) == wanted
            seen.add(drawn)
        assert len(seen) > min(10, size // 2)


def test_undersampled_stumps_rank_held_out_rows_without_their_labels(spark):
    rng = random.Random(5)
    data = [(i, rng.randrange(10), rng.choice(["a", "b", None]), 1.0 * rng.randrange(5)) for i in range(3000)]
    data = [(*row, int(rng.random() < 0.05 + 0.03 * row[1] + 0.1 * (row[2] == "b"))) for row in data]
    table = spark.createDataFrame(data, "encounter_id long, visits int, code string, noise double, label int")
    train, held = table.where("encounter_id < 2000"), table.where("encounter_id >= 2000")
    steps = stumps.fit_steps(train, ["code"], ["visits", "noise"])
    model = stumps.boost_stumps(stumps.with_codes(train, steps, "encounter_id", "label"), 3, rounds=15, rate=0.3, undersample=True)
    assert model[2].any() or model[0].any()
    scores = [stumps.score_stumps(stumps.with_codes(h, steps, "encounter_id", "label"), model, "encounter_id", "label") for h in (held, held.withColumn("label", F.lit(0)))]
    assert scores[0].drop("label").exceptAll(scores[1].drop("label")).isEmpty()
    curve = metrics.score_curve(scores[0].withColumn("split", F.lit("t")), ["split"])
    assert metrics.curve_summary(curve, ["split"]).first()["roc_auc"] > 0.6


def test_one_class_gives_a_flat_model(spark):
    train = spark.createDataFrame([(1, 0, b"\0"), (2, 0, b"\1")], "encounter_id long, label int, codes binary")
    assert not stumps.boost_stumps(train, 1, rounds=3, rate=0.1, undersample=True).any()


def test_rows_are_packed_into_few_blocks_for_the_rounds():
    rng = np.random.default_rng(6)
    codes, labels = rng.integers(0, 9, (3000, 4)).astype(np.uint8), rng.integers(0, 2, 3000)
    rows = pd.DataFrame({"label": labels, "place": np.arange(3000), "codes": [c.tobytes() for c in codes]})
    blocks = pd.concat(stumps._packed(iter([rows[:1000], rows[1000:1000], rows[1000:]]), 4)).set_index("label")
    assert sorted(blocks.index) == [0, 1]
    for label, block in blocks.iterrows():
        places = np.frombuffer(block["places"], np.int64)
        assert (places == np.flatnonzero(labels == label)).all() and block["n"] == len(places)
        assert (np.frombuffer(block["columns"], np.uint8).reshape(4, -1).T == codes[places]).all()


def test_categories_get_the_rate_of_their_rows_over_all_tasks(spark):
    data = [(i, "a" if i % 4 else None, int(i % 8 == 0)) for i in range(400)]
    table = spark.createDataFrame(data, "encounter_id long, code string, label int").repartition(7)
    steps = stumps.fit_steps(table, ["code"], ["encounter_id"])
    assert steps.categories["code"] == pytest.approx({"": (50 + 20 * 0.125) / 120, "a": 20 * 0.125 / 320})
