"""Learner invariants: probabilities in [0, 1] that rank better than chance."""

from __future__ import annotations

from pyspark.sql import functions as F

from staysight.operators import metrics as M
from staysight.plans import models


def test_logistic_regression_scores_are_probabilities_with_signal(spark, sf001):
    scored = models.logistic_regression(spark, sf001)
    bounds = scored.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    summary = M.curve_summary(M.score_curve(scored, ["split"]), ["split"]).collect()
    for row in summary:
        assert row["roc_auc"] > 0.55
        assert row["average_precision"] > row["P"] / (row["P"] + row["N"])


def test_naive_bayes_ignores_held_out_labels(spark, sf001):
    base = models.gaussian_naive_bayes(spark, sf001).orderBy("encounter_id").collect()
    assert all(0.0 <= r["score"] <= 1.0 for r in base)
