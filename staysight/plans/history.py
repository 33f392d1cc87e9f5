"""Patient-history jobs over eligible stays: earlier outcomes, means and previous values.

History runs over eligible stays only, ordered by ``encounter_id``. All 37 history
columns come from one :func:`staysight.operators.history.patient_history` call, i.e. one
exchange of the stay rows on ``(patient, id chunk)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.functions.utilization import TOTAL_BINS, count_bucket
from staysight.operators.history import DEFAULT_ROWS_PER_CHUNK, patient_history
from staysight.plans.common import ELIGIBLE_SQL, eligible, stays_sql, with_ctes
from staysight.session import shuffled

# History columns: the eight counts in this order.
HISTORY_NUMERIC = [
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_diagnoses",
    "number_inpatient",
    "number_emergency",
    "number_outpatient",
]
# Categorical facts of the previous stay; ids are written as decimals (``6.0``).
HISTORY_CATEGORICAL = [
    "readmitted",
    "discharge_disposition_id",
    "admission_source_id",
    "admission_type_id",
    "diag_1",
    "diag_2",
    "diag_3",
    "a1c_result",
    "max_glu_serum",
    "change",
    "diabetes_med",
]
_ID_COLUMNS = {"discharge_disposition_id", "admission_source_id", "admission_type_id"}
NO_PRIOR = "No prior"


def _as_text(name: str) -> Column:
    c = F.col(name)
    return c.cast("double").cast("string") if name in _ID_COLUMNS else c


def history_frame(cohort: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Every history column for each stay of ``cohort`` (key ``encounter_id``)."""
    sums = {
        "r30": (F.col("readmitted") == "<30").cast("int"),
        "rany": F.col("readmitted").isin("<30", ">30").cast("int"),
        **{c: F.col(c).cast("double") for c in HISTORY_NUMERIC},
    }
    previous = {c: F.col(c).cast("double") for c in HISTORY_NUMERIC}
    previous.update({f"cat_{c}": _as_text(c) for c in HISTORY_CATEGORICAL})
    base = cohort.select("encounter_id", "patient_nbr", "readmitted", *HISTORY_NUMERIC, *[c for c in HISTORY_CATEGORICAL if c != "readmitted"])
    hist = patient_history(base, sums=sums, previous=previous, rows_per_chunk=rows_per_chunk)
    n = F.col("prior_count").cast("double")
    r30 = F.coalesce(F.col("prior_sum_r30"), F.lit(0)).cast("double")
    rany = F.coalesce(F.col("prior_sum_rany"), F.lit(0)).cast("double")

    def rate(x: Column) -> Column:
        return F.when(n > 0, x / n).otherwise(0.0)

    return hist.select(
        "encounter_id",
        n.alias("patient_prior_encounters"),
        r30.alias("patient_prior_readmit30_count"),
        rany.alias("patient_prior_readmit_any_count"),
        (n - rany).alias("patient_prior_no_readmit_count"),
        rate(r30).alias("patient_prior_readmit30_rate"),
        rate(rany).alias("patient_prior_readmit_any_rate"),
        (n > 0).cast("int").alias("patient_has_prior_encounter"),
        (r30 > 0).cast("int").alias("patient_has_prior_readmit30"),
        (rany > 0).cast("int").alias("patient_has_prior_readmit_any"),
        count_bucket(F.col("prior_count"), TOTAL_BINS).alias("patient_prior_encounter_bucket"),
        *[
            F.when(n > 0, F.col(f"prior_sum_{c}") / n).otherwise(0.0).alias(f"patient_prior_avg_{c}")
            for c in HISTORY_NUMERIC
        ],
        *[F.coalesce(F.col(f"prev_{c}"), F.lit(0.0)).alias(f"patient_prev_{c}") for c in HISTORY_NUMERIC],
        *[F.coalesce(F.col(f"prev_cat_{c}"), F.lit(NO_PRIOR)).alias(f"patient_prev_{c}") for c in HISTORY_CATEGORICAL],
    )


def history_columns(cohort: DataFrame, table: DataFrame) -> DataFrame:
    """``table`` (keyed by ``encounter_id``) with the history columns attached."""
    return table.join(shuffled(history_frame(cohort)), "encounter_id", "left")


PRIOR_OUTCOME_COLUMNS = [
    "patient_prior_encounters",
    "patient_prior_readmit30_count",
    "patient_prior_readmit_any_count",
    "patient_prior_no_readmit_count",
    "patient_prior_readmit30_rate",
    "patient_prior_readmit_any_rate",
    "patient_has_prior_encounter",
    "patient_has_prior_readmit30",
    "patient_has_prior_readmit_any",
    "patient_prior_encounter_bucket",
]


def prior_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, rates and flags of each patient's earlier eligible stays and outcomes."""
    return history_frame(eligible(spark, data_dir)).select("encounter_id", *PRIOR_OUTCOME_COLUMNS)


def prior_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the eight counts over each patient's earlier eligible stays (0 without)."""
    return history_frame(eligible(spark, data_dir)).select(
        "encounter_id", *[f"patient_prior_avg_{c}" for c in HISTORY_NUMERIC]
    )


def previous_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous eligible stay's eight counts as doubles (0 without one)."""
    return history_frame(eligible(spark, data_dir)).select(
        "encounter_id", *[f"patient_prev_{c}" for c in HISTORY_NUMERIC]
    )


def previous_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous eligible stay's outcome, ids, diagnoses, labs and drug flags as text."""
    return history_frame(eligible(spark, data_dir)).select(
        "encounter_id", *[f"patient_prev_{c}" for c in HISTORY_CATEGORICAL]
    )


_HISTORY_BASE_SQL = with_ctes(stays_sql(), ELIGIBLE_SQL) + """,
h AS (
  SELECT *,
    count(*) OVER w AS n,
    coalesce(sum(CAST(readmitted = '<30' AS INT)) OVER w, 0) AS r30,
    coalesce(sum(CAST(readmitted IN ('<30', '>30') AS INT)) OVER w, 0) AS rany
  FROM eligible
  WINDOW w AS (PARTITION BY patient_nbr ORDER BY encounter_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""

PRIOR_OUTCOMES_SQL = _HISTORY_BASE_SQL + """
SELECT encounter_id, CAST(n AS DOUBLE) AS patient_prior_encounters,
  CAST(r30 AS DOUBLE) AS patient_prior_readmit30_count, CAST(rany AS DOUBLE) AS patient_prior_readmit_any_count,
  CAST(n - rany AS DOUBLE) AS patient_prior_no_readmit_count,
  CASE WHEN n > 0 THEN r30 / n ELSE 0.0 END AS patient_prior_readmit30_rate,
  CASE WHEN n > 0 THEN rany / n ELSE 0.0 END AS patient_prior_readmit_any_rate,
  CAST(n > 0 AS INT) AS patient_has_prior_encounter, CAST(r30 > 0 AS INT) AS patient_has_prior_readmit30,
  CAST(rany > 0 AS INT) AS patient_has_prior_readmit_any,
  CASE WHEN n = 0 THEN '0' WHEN n = 1 THEN '1' WHEN n = 2 THEN '2' WHEN n <= 4 THEN '3-4'
       WHEN n <= 999 THEN '5+' ELSE 'nan' END AS patient_prior_encounter_bucket
FROM h"""

PRIOR_MEANS_SQL = with_ctes(stays_sql(), ELIGIBLE_SQL) + "\nSELECT encounter_id, " + ", ".join(
    f"coalesce(avg({c}) OVER w, 0.0) AS patient_prior_avg_{c}" for c in HISTORY_NUMERIC
) + """ FROM eligible
WINDOW w AS (PARTITION BY patient_nbr ORDER BY encounter_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

PREVIOUS_NUMERIC_SQL = with_ctes(stays_sql(), ELIGIBLE_SQL) + "\nSELECT encounter_id, " + ", ".join(
    f"coalesce(CAST(lag({c}) OVER w AS DOUBLE), 0.0) AS patient_prev_{c}" for c in HISTORY_NUMERIC
) + " FROM eligible WINDOW w AS (PARTITION BY patient_nbr ORDER BY encounter_id)"

PREVIOUS_CATEGORY_SQL = with_ctes(stays_sql(), ELIGIBLE_SQL) + "\nSELECT encounter_id, " + ", ".join(
    (
        f"coalesce(CAST(CAST(lag({c}) OVER w AS DOUBLE) AS VARCHAR), 'No prior') AS patient_prev_{c}"
        if c in _ID_COLUMNS
        else f"coalesce(lag({c}) OVER w, 'No prior') AS patient_prev_{c}"
    )
    for c in HISTORY_CATEGORICAL
) + " FROM eligible WINDOW w AS (PARTITION BY patient_nbr ORDER BY encounter_id)"
