"""Hand-computed metric cases with ties, built in the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staysight.operators import metrics as M
from staysight.operators.ranking import row_positions, running_totals
from staysight.plans.evaluation import average_percentiles

SCORES = [0.9, 0.8, 0.8, 0.4, 0.3, 0.1]
LABELS = [1, 0, 1, 0, 1, 0]


@pytest.fixture()
def six(spark):
    rows = [("m", "validation", i + 1, y, s) for i, (s, y) in enumerate(zip(SCORES, LABELS))]
    return spark.createDataFrame(rows, "model string, split string, row_id long, label int, score double")


def test_average_precision_and_roc_with_ties(six):
    summary = M.curve_summary(M.score_curve(six, ["model"]), ["model"]).first()
    assert summary["average_precision"] == pytest.approx(34 / 45)
    assert summary["roc_auc"] == pytest.approx(13 / 18)


def test_strictly_increasing_transform_keeps_ranking_metrics(six):
    moved = six.withColumn("score", F.exp(F.col("score") * 3) + 7)
    a = M.curve_summary(M.score_curve(six, ["model"]), ["model"]).first()
    b = M.curve_summary(M.score_curve(moved, ["model"]), ["model"]).first()
    assert a["average_precision"] == pytest.approx(b["average_precision"])
    assert a["roc_auc"] == pytest.approx(b["roc_auc"])


def test_constant_score_gives_prevalence_and_half(six):
    flat = six.withColumn("score", F.lit(0.2))
    s = M.curve_summary(M.score_curve(flat, ["model"]), ["model"]).first()
    assert s["average_precision"] == pytest.approx(0.5)
    assert s["roc_auc"] == pytest.approx(0.5)


def test_best_thresholds_ties_go_low(six):
    got = {r["strategy"]: r["threshold"] for r in M.best_thresholds(M.score_curve(six, ["model"]), ["model"]).collect()}
    assert got["best_f1"] == pytest.approx(0.3)
    assert got["best_f2"] == pytest.approx(0.3)
    for floor in ("0.12", "0.15", "0.20"):
        assert got[f"max_recall_precision_ge_{floor}"] == pytest.approx(0.1)
    assert got["default_0.5"] == 0.5


def test_unreachable_precision_floor_gives_no_row(spark):
    # ten rows, one positive scored lowest: the best precision anywhere is 1/10
    rows = [("m", i, 1 if i == 9 else 0, 1.0 - i / 10) for i in range(10)]
    df = spark.createDataFrame(rows, "model string, row_id long, label int, score double")
    got = {r["strategy"] for r in M.best_thresholds(M.score_curve(df, ["model"]), ["model"]).collect()}
    assert got == {"default_0.5", "best_f1", "best_f2"}


@pytest.mark.parametrize("single_task_rows", [0, 1_000_000])
def test_positions_split_ties_by_row_id(six, single_task_rows):
    pos = row_positions(six, ["model"], "score", "row_id", buckets=3, single_task_rows=single_task_rows)
    got = {r["row_id"]: r["position"] for r in pos.collect()}
    assert got == {6: 1, 5: 2, 4: 3, 2: 4, 3: 5, 1: 6}
    desc = row_positions(six, ["model"], "score", "row_id", descending=True, buckets=3, single_task_rows=single_task_rows)
    got = {r["row_id"]: r["position"] for r in desc.collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6}


def test_average_percentile_example(six):
    got = {r["row_id"]: r["percentile"] for r in average_percentiles(six, ["model"]).collect()}
    want = {1: 1.0, 2: 0.75, 3: 0.75, 4: 0.5, 5: 1 / 3, 6: 1 / 6}
    assert got == pytest.approx(want)


@pytest.mark.parametrize("single_task_rows", [0, 1_000_000])
def test_running_totals_match_plain_cumsum_on_heavy_ties(spark, single_task_rows):
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(7)
    n = 3000
    pdf = pd.DataFrame({"g": rng.integers(0, 3, n), "k": np.arange(n), "v": rng.integers(0, 5, n).astype(float)})
    pdf.loc[pdf.index % 2 == 0, "v"] = 1.0  # half the rows share one value
    df = spark.createDataFrame(pdf).withColumn("one", F.lit(1))
    # single_task_rows=0 forces the bucketed path, the default takes one window per group
    out = running_totals(df, ["g"], ["v", "k"], {"c": "one"}, buckets=8, single_task_rows=single_task_rows).toPandas()
    pdf = pdf.sort_values(["g", "v", "k"])
    pdf["c"] = pdf.groupby("g").cumcount() + 1
    merged = out.merge(pdf[["k", "c"]], on="k", suffixes=("", "_want"))
    assert (merged["c"] == merged["c_want"]).all()
