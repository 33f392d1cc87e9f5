"""Score reports and corrected rules on small hand-made tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from staysight.functions.medication import DRUG_COLUMNS, medication_detail_columns
from staysight.plans import evaluation, features
from staysight.sources.encounters import ENCOUNTER_FIELDS


@pytest.fixture()
def folder(spark, tmp_path):
    """Made-up scores of six stays of four patients."""
    rows = [(1, 0, 0.1), (2, 1, 0.2), (3, 0, 0.2), (4, 1, 0.9)]
    scores = [("m", "test", i, label, score) for i, label, score in rows]
    spark.createDataFrame(scores, "model string, split string, row_id long, label int, score double").write.parquet(str(tmp_path / "model_scores.parquet"))
    owners = spark.createDataFrame([(1, 10), (2, 10), (3, 11), (4, 12)], "encounter_id long, patient_nbr long")
    kinds = {n: t for n, t in ENCOUNTER_FIELDS if n not in owners.columns}
    owners.select("*", *(F.lit(None).cast(t).alias(n) for n, t in kinds.items())).write.parquet(str(tmp_path / "encounters.parquet"))
    return str(tmp_path)


def test_deciles_keep_ties_together(spark, folder):
    got = sorted((r["decile"], r["rows"], round(r["mean_score"], 9), r["observed_rate"]) for r in evaluation.calibration_report(spark, folder).collect())
    assert got == [(1, 1, 0.1, 0.0), (3, 2, 0.2, 0.5), (8, 1, 0.9, 1.0)]


def test_patients_count_once(spark, folder):
    top = {r["top_fraction"]: r for r in evaluation.patient_level_lift(spark, folder).collect()}
    assert set(top) == {0.01, 0.05, 0.1, 0.2}
    row = top[0.2]
    assert (row["patients"], row["n_flagged"], row["positives_captured"]) == (3, 1, 1)
    assert row["recall_at_k"] == 0.5 and row["lift"] == pytest.approx(1.5)


def test_missing_drug_status_counts_as_no(spark):
    row = spark.range(1).select(*(F.lit("Up" if k == 0 else None).cast("string").alias(c) for k, c in enumerate(DRUG_COLUMNS)))
    got = row.select(*medication_detail_columns()).first()
    assert (got["med_count_no"], got["med_count_up"]) == (len(DRUG_COLUMNS) - 1, 1)


def test_medication_view_drops_every_medication_column():
    left = features.view_columns(["age", "diabetes_med", "patient_prev_diabetes_med", "insulin"])["drop_medication"]
    assert left == ["age"]
