"""Streaming risk scoring of arriving records with stored history and a saved model.

Each micro-batch of distinct records is completed with cohort defaults, joined to the
per-patient history snapshot of stored stays (stream-static joins against small,
pre-aggregated tables), scored by the saved pipeline, flagged at the chosen threshold
and placed as a percentile among reference scores. Records never see one another, so
the scoring is stateless apart from the redelivery dedup. Each batch is written under
its batch id with overwrite, so a replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.functions.demographics import age_midpoint
from staysight.functions.medication import meds_changed, meds_used
from staysight.operators.ranking import running_totals
from staysight.operators.scalars import with_scalars
from staysight.plans.serving import attach_history, complete_records
from staysight.sources.encounters import COUNT_COLUMNS
from staysight.streaming.incoming import record_stream

HISTORY_INPUTS = ["prior_encounters", "prior_readmit30_count", "prior_readmit30_rate"]
SERVING_FEATURES = COUNT_COLUMNS + ["age_midpoint", "num_diabetes_meds_used", "num_diabetes_med_changes"] + HISTORY_INPUTS


def serving_columns() -> list[Column]:
    """Numeric serving features of a record or stay that already carries history inputs."""
    return [F.col(c).cast("double").alias(c) for c in COUNT_COLUMNS] + [
        F.coalesce(age_midpoint(F.col("age")), F.lit(65.0)).alias("age_midpoint"),
        meds_used().cast("double").alias("num_diabetes_meds_used"),
        meds_changed().cast("double").alias("num_diabetes_med_changes"),
    ] + [F.col(c).cast("double").alias(c) for c in HISTORY_INPUTS]


def percentile_among(scores: DataFrame, reference: DataFrame) -> DataFrame:
    """Add ``percentile``: 100 x share of reference scores at or below each score.

    ``reference`` holds (score, c) counts. Reference counts and probe scores are merged
    into one ordered list (reference first at equal scores) and a distributed running
    count answers every probe.
    """
    total = reference.agg(F.sum("c").alias("__n"))
    probes = scores.select("score").distinct().withColumn("c", F.lit(0).cast("long")).withColumn("__kind", F.lit(1))
    merged = running_totals(reference.withColumn("__kind", F.lit(0)).unionByName(probes), [], ["score", "__kind"], {"__le": "c"})
    at = merged.filter(F.col("__kind") == 1).select("score", "__le")
    return (
        with_scalars(scores.join(at, "score", "left"), total)
        .withColumn("percentile", F.when(F.col("__n") > 0, 100.0 * F.col("__le") / F.col("__n")))
        .drop("__le", "__n")
    )


def start_scoring(
    spark: SparkSession,
    source: str,
    *,
    file_pattern: str | None,
    model_path: str,
    threshold: float,
    defaults: DataFrame,
    snapshot: DataFrame,
    reference: DataFrame,
    table: str,
    checkpoint: str,
):
    """Start the scoring stream (processes what is available, then stops)."""
    model = PipelineModel.load(model_path)
    completed = complete_records(record_stream(spark, source, file_pattern=file_pattern), defaults)
    with_history = attach_history(completed, snapshot)
    features = with_history.select("record_id", "received_at", "patient_nbr", *serving_columns())
    scored = model.transform(features).select(
        "record_id", "received_at", "patient_nbr", *HISTORY_INPUTS, vector_to_array("probability")[1].alias("score")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        placed = percentile_among(batch, reference).withColumn("flagged", F.col("score") >= F.lit(threshold))
        placed.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return (
        scored.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
