"""Patient history: the chunked computation equals a plain per-patient window."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from staysight.operators.history import patient_history
from staysight.plans.common import eligible
from staysight.plans.history import history_frame


def _plain(df):
    w = Window.partitionBy("patient_nbr").orderBy("encounter_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return df.select(
        "encounter_id",
        (F.row_number().over(w) - 1).alias("prior_count"),
        F.coalesce(F.sum("time_in_hospital").over(before), F.lit(0)).alias("prior_sum_t"),
        F.lag("diag_1").over(w).alias("prev_d"),
    )


def test_chunked_history_equals_window(spark, sf001):
    cohort = eligible(spark, sf001).select("encounter_id", "patient_nbr", "time_in_hospital", "diag_1")
    want = {r["encounter_id"]: tuple(r)[1:] for r in _plain(cohort).collect()}
    for width in (1_000_000, 10**9, None):
        got = patient_history(
            cohort,
            sums={"t": F.col("time_in_hospital")},
            previous={"d": F.col("diag_1")},
            width=width,
            rows_per_chunk=500,
        ).select("encounter_id", "prior_count", "prior_sum_t", "prev_d")
        assert {r["encounter_id"]: tuple(r)[1:] for r in got.collect()} == want


def test_history_of_one_patient(spark):
    rows = [
        (3, 9, "<30", 2, "428", 1, 1, 1),
        (1, 9, ">30", 4, "250.83", 6, 1, 7),
        (2, 9, "NO", 6, None, 1, 2, 7),
        (5, 8, "<30", 1, "V57", 1, 1, 1),
    ]
    schema = "encounter_id long, patient_nbr long, readmitted string, time_in_hospital int, diag_1 string, discharge_disposition_id int, admission_source_id int, admission_type_id int"
    base = spark.createDataFrame(rows, schema)
    for c in ["num_lab_procedures", "num_procedures", "num_medications", "number_diagnoses", "number_inpatient", "number_emergency", "number_outpatient"]:
        base = base.withColumn(c, F.lit(1))
    for c in ["diag_2", "diag_3", "a1c_result", "max_glu_serum", "change", "diabetes_med"]:
        base = base.withColumn(c, F.lit("x"))
    got = {r["encounter_id"]: r for r in history_frame(base, rows_per_chunk=1).collect()}
    assert got[1]["patient_prior_encounters"] == 0 and got[1]["patient_prev_readmitted"] == "No prior"
    assert got[2]["patient_prior_readmit_any_count"] == 1 and got[2]["patient_prev_discharge_disposition_id"] == "6.0"
    assert got[3]["patient_prior_encounters"] == 2 and got[3]["patient_prev_diag_1"] == "No prior"
    assert got[3]["patient_prior_avg_time_in_hospital"] == 5.0 and got[3]["patient_prev_time_in_hospital"] == 6.0
    assert got[3]["patient_prior_readmit_any_rate"] == 0.5 and got[3]["patient_prior_encounter_bucket"] == "2"
    assert got[5]["patient_prior_encounters"] == 0


def test_history_ignores_row_order_and_partitioning(spark, sf001):
    cohort = eligible(spark, sf001)
    a = history_frame(cohort).orderBy("encounter_id").collect()
    b = history_frame(cohort.repartition(13, "readmitted").orderBy(F.rand(3))).orderBy("encounter_id").collect()
    assert a == b
