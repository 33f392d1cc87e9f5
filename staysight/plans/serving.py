"""Jobs for arriving records: cohort defaults, stored patient history, and score placement.

New records never see one another: their history comes only from stored eligible stays,
summarised once per patient (count, positives, last stay) by a partial aggregate, so a
patient with a huge share of stays costs one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.operators.scalars import with_scalars
from staysight.plans.common import ELIGIBLE_SQL, eligible, output_dir, stays_sql, with_ctes
from staysight.sources.encounters import COUNT_COLUMNS, DRUG_COLUMNS
from staysight.sources.scores import INCOMING_SCHEMA, incoming_records
from staysight.streaming.history import update_history

# Integer and text columns of an arriving record (ids and arrival time excluded).
RECORD_INT_COLUMNS = [f.name for f in INCOMING_SCHEMA.fields if f.dataType.simpleString() == "int"]
RECORD_TEXT_COLUMNS = [f.name for f in INCOMING_SCHEMA.fields if f.dataType.simpleString() == "string"]
MODE_COLUMNS = [c for c in RECORD_TEXT_COLUMNS if c != "weight" and c not in DRUG_COLUMNS]


def cohort_defaults(cohort: DataFrame) -> DataFrame:
    """One row of defaults: rounded-half-even medians of the integer columns and the most
    frequent value (smallest on ties) of the text columns."""
    return cohort.agg(
        *[F.bround(F.median(c), 0).cast("int").alias(c) for c in RECORD_INT_COLUMNS],
        *[F.mode(c, deterministic=True).alias(c) for c in MODE_COLUMNS],
    )


def complete_records(records: DataFrame, defaults: DataFrame) -> DataFrame:
    """Fill each null of a record with its default: medians, modes, drugs ``No``, weight null."""
    d = defaults.select(*[F.col(c).alias(f"__d_{c}") for c in defaults.columns])
    joined = with_scalars(records, d)
    out = []
    for c in records.columns:
        if c in RECORD_INT_COLUMNS or c in MODE_COLUMNS:
            out.append(F.coalesce(F.col(c), F.col(f"__d_{c}")).alias(c))
        elif c in DRUG_COLUMNS:
            out.append(F.coalesce(F.col(c), F.lit("No")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def complete_incoming_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving records with every gap filled by eligible-cohort defaults."""
    return complete_records(incoming_records(spark, data_dir), cohort_defaults(eligible(spark, data_dir)))


_RECORDS_SQL = """
records AS (
  SELECT DISTINCT ON (record_id) * REPLACE (""" + ", ".join(f"nullif({c}, '?') AS {c}" for c in RECORD_TEXT_COLUMNS) + """)
  FROM incoming_records ORDER BY record_id
)"""

COMPLETE_INCOMING_RECORDS_SQL = with_ctes(stays_sql(), ELIGIBLE_SQL, _RECORDS_SQL) + """,
d AS (SELECT """ + ", ".join(
    [f"CAST(round_even(quantile_cont({c}, 0.5), 0) AS INT) AS {c}" for c in RECORD_INT_COLUMNS]
    + [
        f"(SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM eligible WHERE {c} IS NOT NULL GROUP BY 1) "
        f"ORDER BY n DESC, v COLLATE C LIMIT 1) AS {c}"
        for c in MODE_COLUMNS
    ]
) + """ FROM eligible)
SELECT """ + ", ".join(
    (
        f"coalesce(r.{f.name}, d.{f.name}) AS {f.name}"
        if f.name in RECORD_INT_COLUMNS or f.name in MODE_COLUMNS
        else f"coalesce(r.{f.name}, 'No') AS {f.name}"
        if f.name in DRUG_COLUMNS
        else f"r.{f.name}"
    )
    for f in INCOMING_SCHEMA.fields
) + " FROM records r CROSS JOIN d"


def patient_snapshot(cohort: DataFrame) -> DataFrame:
    """Per patient: stored stays, 30-day readmissions, and the last stay's facts."""
    return cohort.groupBy("patient_nbr").agg(
        F.count(F.lit(1)).alias("prior_encounters"),
        F.sum("label").cast("long").alias("prior_readmit30_count"),
        F.max_by(F.struct("encounter_id", "time_in_hospital", "readmitted"), F.col("encounter_id")).alias("__last"),
    )


def attach_history(records: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Records with their patient's stored history (zeros and nulls for new patients)."""
    joined = records.join(snapshot, "patient_nbr", "left")
    n = F.coalesce(F.col("prior_encounters"), F.lit(0)).cast("long")
    k = F.coalesce(F.col("prior_readmit30_count"), F.lit(0)).cast("long")
    return joined.select(
        *[c for c in records.columns],
        n.alias("prior_encounters"),
        k.alias("prior_readmit30_count"),
        F.when(n > 0, k / n).otherwise(0.0).alias("prior_readmit30_rate"),
        F.col("__last.encounter_id").alias("last_encounter_id"),
        F.col("__last.time_in_hospital").alias("last_time_in_hospital"),
        F.col("__last.readmitted").alias("last_readmitted"),
    )


def incoming_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arriving record with its patient's stored eligible-stay history."""
    records = incoming_records(spark, data_dir).select("record_id", "patient_nbr")
    out = attach_history(records, patient_snapshot(eligible(spark, data_dir)))
    return out.select(
        "record_id", "patient_nbr", "prior_encounters", "prior_readmit30_count", "prior_readmit30_rate",
        "last_encounter_id", "last_time_in_hospital", "last_readmitted",
    )


INCOMING_HISTORY_SNAPSHOT_SQL = with_ctes(stays_sql(), ELIGIBLE_SQL, _RECORDS_SQL) + """,
s AS (
  SELECT patient_nbr, count(*) AS n, sum(label) AS k, max(encounter_id) AS last_id FROM eligible GROUP BY 1
)
SELECT r.record_id, r.patient_nbr, coalesce(s.n, 0) AS prior_encounters, coalesce(s.k, 0)::BIGINT AS prior_readmit30_count,
  CASE WHEN coalesce(s.n, 0) > 0 THEN s.k / s.n ELSE 0.0 END AS prior_readmit30_rate,
  e.encounter_id AS last_encounter_id, e.time_in_hospital AS last_time_in_hospital, e.readmitted AS last_readmitted
FROM records r LEFT JOIN s ON r.patient_nbr = s.patient_nbr LEFT JOIN eligible e ON e.encounter_id = s.last_id"""


def patient_history_upkeep(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feed the export to the stored patient history as a stream; returns the history."""
    target = out_dir or output_dir(spark, "patient_history", data_dir)
    return update_history(spark, f"{data_dir}/encounters*.parquet", target)


PATIENT_HISTORY_UPKEEP_SQL = with_ctes(stays_sql(), ELIGIBLE_SQL) + """
SELECT patient_nbr, count(*) AS stays, sum(label)::BIGINT AS readmit30_count,
  count(*) FILTER (WHERE readmitted IN ('<30', '>30')) AS readmit_any_count, max(encounter_id) AS last_encounter_id,
  arg_max(readmitted, encounter_id) AS last_readmitted, """ + ", ".join(f"avg({c}) AS avg_{c}" for c in COUNT_COLUMNS) + """
FROM eligible GROUP BY patient_nbr"""
