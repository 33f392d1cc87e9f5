"""A learner-free risk ranking built from prior use and patient history.

"If we follow up the riskiest 1, 5, 10 and 20% of held-out stays, how many 30-day
readmissions do we catch?" Eligible stays are split by patient (stratified, seeded,
checked for leakage); each stay gets its prior-inpatient bucket and its prior-stay bucket
from the patient history; each bucket is target-encoded with smoothed readmission rates
fitted on training patients only, and the stay's risk score is the mean of the two
encodings. The result is the lift table of validation and test stays.

It exercises the whole distributed path — scan, filter, dedup, patient aggregate, window
history, fitted join state and exact top-k — without a learner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.functions.utilization import VISIT_BINS, count_bucket
from staysight.operators import encoders as E
from staysight.operators.metrics import lift
from staysight.plans.common import eligible
from staysight.plans.evaluation import LIFT_FRACTIONS
from staysight.plans.history import history_frame
from staysight.plans.splits import DEFAULT_SEED, group_split

RISK_INPUTS = ["prior_inpatient_bucket", "patient_prior_encounter_bucket"]


def risk_scores(cohort: DataFrame, seed: int = DEFAULT_SEED, smoothing: float = 20.0) -> DataFrame:
    """Held-out stays with the mean of the two target-encoded history buckets as score."""
    assigned = group_split(cohort, seed)
    hist = history_frame(assigned).select("encounter_id", "patient_prior_encounter_bucket")
    table = assigned.join(hist, "encounter_id").withColumn(
        "prior_inpatient_bucket", count_bucket(F.col("number_inpatient"), VISIT_BINS)
    ).select("encounter_id", "split", "label", *RISK_INPUTS)
    train = table.filter(F.col("split") == "train")
    held = table.filter(F.col("split") != "train")
    for c in RISK_INPUTS:
        held = E.apply_target_encoding(held, E.fit_target_encoding(train, c, seed=seed), c, f"{c}_te", smoothing=smoothing)
    score = sum((F.col(f"{c}_te") for c in RISK_INPUTS), F.lit(0.0)) / len(RISK_INPUTS)
    return held.select("encounter_id", "split", "label", score.alias("score"))


def history_risk_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift at the top 1, 5, 10 and 20% of validation and test stays ranked by history risk."""
    return lift(risk_scores(eligible(spark, data_dir)), ["split"], "encounter_id", LIFT_FRACTIONS)
