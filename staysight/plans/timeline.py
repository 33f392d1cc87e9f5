"""Jobs over admission dates: episodes of care, recent history, and how soon patients return.

A patient's stays are first summed by day. So however many stays one patient has, a window
over the patient holds at most a row for each day of the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysight.operators.scalars import with_scalars
from staysight.plans.common import stays_sql, with_ctes
from staysight.session import shuffled
from staysight.sources.encounters import is_eligible, read_dated_stays, readmit30

#: Days before admission that the recent history looks back.
LOOKBACKS = [30, 90, 365]
#: Days after discharge that return curves cover.
CURVE_DAYS = 365

_DATED_SQL = with_ctes(stays_sql()) + """,
dated AS (
  SELECT s.*, d.admitted_on, d.admitted_on + time_in_hospital AS discharged_on,
    discharge_disposition_id IN (11, 13, 14, 19, 20, 21) AS ended
  FROM stays s JOIN (SELECT DISTINCT encounter_id, admitted_on FROM stay_dates) d USING (encounter_id)
  WHERE d.admitted_on IS NOT NULL
)"""


def episode_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of care and each patient's return, told by dates alone.

    A stay that begins on or before the latest discharge so far continues the episode, as a
    transfer does. Without a return the outcome is ``NO``, or null where the export ends less
    than 30 days after the discharge.
    """
    dated = read_dated_stays(spark, data_dir)
    days = dated.groupBy("patient_nbr", "admitted_on").agg(
        F.max("discharged_on").alias("discharged_on"),
        F.count(F.lit(1)).alias("stays"),
        F.max((~is_eligible()).cast("int")).alias("died_or_hospice"),
    )
    own = Window.partitionBy("patient_nbr").orderBy("admitted_on")
    latest = F.max("discharged_on").over(own.rowsBetween(Window.unboundedPreceding, -1))
    begins = days.withColumn("begins", F.coalesce(F.col("admitted_on") > latest, F.lit(True)).cast("int"))
    episodes = begins.withColumn("episode", F.sum("begins").over(own)).groupBy("patient_nbr", "episode").agg(
        F.min("admitted_on").alias("admitted_on"),
        F.max("discharged_on").alias("discharged_on"),
        F.sum("stays").alias("stays"),
        F.max("died_or_hospice").alias("died_or_hospice"),
    )
    returned = episodes.withColumn("days_to_return", F.datediff(F.lead("admitted_on").over(own), "discharged_on"))
    known = with_scalars(returned, dated.agg(F.max("admitted_on").alias("last_day")))
    outcome = (
        F.when(F.col("days_to_return") <= 30, "<30")
        .when(F.col("days_to_return") > 30, ">30")
        .when(F.datediff("last_day", "discharged_on") >= 30, "NO")
    )
    return known.select(
        "patient_nbr", "admitted_on", "discharged_on", "stays", "died_or_hospice", "days_to_return", outcome.alias("outcome")
    )


EPISODE_READMISSIONS_SQL = _DATED_SQL + """,
marked AS (
  SELECT *, coalesce(admitted_on > max(discharged_on) OVER (
    PARTITION BY patient_nbr ORDER BY admitted_on, encounter_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins
  FROM dated
),
numbered AS (SELECT *, count_if(begins) OVER (PARTITION BY patient_nbr ORDER BY admitted_on, encounter_id) AS episode FROM marked),
episodes AS (
  SELECT patient_nbr, min(admitted_on) AS admitted_on, max(discharged_on) AS discharged_on,
    count(*) AS stays, max(ended::INT) AS died_or_hospice
  FROM numbered GROUP BY patient_nbr, episode
),
followed AS (
  SELECT *, (lead(admitted_on) OVER (PARTITION BY patient_nbr ORDER BY admitted_on) - discharged_on)::INT AS days_to_return
  FROM episodes
)
SELECT *, CASE WHEN days_to_return <= 30 THEN '<30' WHEN days_to_return > 30 THEN '>30'
  WHEN (SELECT max(admitted_on) FROM dated) - discharged_on >= 30 THEN 'NO' END AS outcome
FROM followed"""


def recent_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What happened to a patient in the 30, 90 and 365 days before each eligible stay.

    Only stays that had ended by the admission count. A readmission counts from 30 days after
    its discharge on, when it was known.
    """
    dated = read_dated_stays(spark, data_dir).where(is_eligible()).select(
        "encounter_id", "patient_nbr", "time_in_hospital", readmit30().alias("readmit30"),
        F.unix_date("admitted_on").alias("day"), F.unix_date("discharged_on").alias("left"),
    )
    ends = dated.select("patient_nbr", F.col("left").alias("day"), F.lit(1).alias("n"), "time_in_hospital", "readmit30")
    starts = dated.select("patient_nbr", "day", *(F.lit(0).alias(c) for c in ("n", "time_in_hospital", "readmit30")))
    days = ends.unionByName(starts).groupBy("patient_nbr", "day").agg(
        *(F.sum(c).alias(c) for c in ("n", "time_in_hospital", "readmit30"))
    )
    own = Window.partitionBy("patient_nbr").orderBy("day")
    ended = F.when(F.col("n") > 0, F.col("day"))
    known = days.select(
        "patient_nbr", "day", F.col("n").alias("ended_today"),
        F.max(ended).over(own.rangeBetween(Window.unboundedPreceding, 0)).alias("last_end"),
        F.max(ended).over(own.rangeBetween(Window.unboundedPreceding, -1)).alias("end_before"),
        *(F.sum("n").over(own.rangeBetween(-w, 0)).alias(f"stays_{w}") for w in LOOKBACKS),
        *(F.sum("time_in_hospital").over(own.rangeBetween(-w, 0)).alias(f"hospital_days_{w}") for w in LOOKBACKS),
        F.coalesce(F.sum("readmit30").over(own.rangeBetween(-365, -30)), F.lit(0)).alias("known_readmit30_365"),
    )
    # A stay that ends on its first day is among those that ended by its admission.
    itself = (F.col("left") <= F.col("day")).cast("int")
    alone = (itself == 1) & (F.col("ended_today") == 1)
    return dated.join(shuffled(known), ["patient_nbr", "day"]).select(
        "encounter_id",
        (F.col("day") - F.when(alone, F.col("end_before")).otherwise(F.col("last_end"))).alias("days_since_discharge"),
        *((F.col(f"stays_{w}") - itself).alias(f"stays_{w}") for w in LOOKBACKS),
        *(f"hospital_days_{w}" for w in LOOKBACKS),
        "known_readmit30_365",
    )


RECENT_HISTORY_FEATURES_SQL = _DATED_SQL + """,
own AS (SELECT * FROM dated WHERE NOT ended),
pairs AS (
  SELECT a.encounter_id, b.time_in_hospital AS days, b.readmitted, a.admitted_on - b.discharged_on AS gap
  FROM own a LEFT JOIN own b
    ON a.patient_nbr = b.patient_nbr AND a.encounter_id <> b.encounter_id AND b.discharged_on <= a.admitted_on
)
SELECT encounter_id, min(gap)::INT AS days_since_discharge, """ + ", ".join(
    [f"count(*) FILTER (gap <= {w}) AS stays_{w}" for w in LOOKBACKS]
    + [f"coalesce(sum(days) FILTER (gap <= {w}), 0)::BIGINT AS hospital_days_{w}" for w in LOOKBACKS]
) + """,
  count(*) FILTER (readmitted = '<30' AND gap BETWEEN 30 AND 365) AS known_readmit30_365
FROM pairs GROUP BY encounter_id"""


def return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of patients back by each day after discharge, for each discharge destination.

    Stays without a return count as long as the export follows them (a Kaplan-Meier curve).
    """
    dated = read_dated_stays(spark, data_dir).select(
        "patient_nbr", "discharge_disposition_id",
        F.unix_date("admitted_on").alias("day"), F.unix_date("discharged_on").alias("left"),
    )
    admitted = dated.select("patient_nbr", "day", F.col("day").alias("admitted"))
    left = dated.select("patient_nbr", F.col("left").alias("day"), F.lit(None).cast("int").alias("admitted"))
    days = admitted.unionByName(left).groupBy("patient_nbr", "day").agg(F.max("admitted").alias("admitted"))
    after = Window.partitionBy("patient_nbr").orderBy("day").rangeBetween(1, Window.unboundedFollowing)
    returns = days.select("patient_nbr", F.col("day").alias("left"), F.min("admitted").over(after).alias("back"))
    followed = with_scalars(
        dated.where(is_eligible()).join(shuffled(returns), ["patient_nbr", "left"]), dated.agg(F.max("day").alias("last_day"))
    )
    length = F.least(F.coalesce("back", "last_day") - F.col("left"), F.lit(CURVE_DAYS + 1))
    ends = followed.groupBy("discharge_disposition_id", F.greatest(length, F.lit(0)).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count("back").alias("returned")
    )
    grid = ends.select("discharge_disposition_id").distinct().select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(CURVE_DAYS + 1))).alias("day")
    )
    own = Window.partitionBy("discharge_disposition_id").orderBy("day")
    risk = grid.join(ends, ["discharge_disposition_id", "day"], "left").select(
        "discharge_disposition_id", "day",
        F.coalesce(F.sum("n").over(own.rowsBetween(0, Window.unboundedFollowing)), F.lit(0)).alias("at_risk"),
        F.coalesce("returned", F.lit(0)).alias("returned"),
    ).where(F.col("day").between(1, CURVE_DAYS))
    stayed = F.when(F.col("at_risk") > 0, 1 - F.col("returned") / F.col("at_risk")).otherwise(1.0)
    return risk.select("*", (1 - F.product(stayed).over(own)).alias("share_returned"))


RETURN_CURVE_SQL = _DATED_SQL + f""",
followed AS (
  SELECT a.encounter_id, a.discharge_disposition_id, a.discharged_on, min(b.admitted_on) - a.discharged_on AS back,
    coalesce(min(b.admitted_on), any_value(l.last_day)) - a.discharged_on AS length
  FROM dated a LEFT JOIN dated b ON a.patient_nbr = b.patient_nbr AND b.admitted_on > a.discharged_on
    CROSS JOIN (SELECT max(admitted_on) AS last_day FROM dated) l
  WHERE NOT a.ended GROUP BY a.encounter_id, a.discharge_disposition_id, a.discharged_on
),
days AS (
  SELECT discharge_disposition_id, t.day::INT AS day,
    count_if(length >= t.day)::BIGINT AS at_risk, count(*) FILTER (back = t.day) AS returned
  FROM followed, range(1, {CURVE_DAYS + 1}) t(day) GROUP BY discharge_disposition_id, t.day
)
SELECT *, 1 - product(CASE WHEN at_risk > 0 THEN 1 - returned / at_risk ELSE 1 END)
  OVER (PARTITION BY discharge_disposition_id ORDER BY day) AS share_returned
FROM days"""
