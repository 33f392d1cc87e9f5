"""Score tables, the trial ledger and arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from staysight.sources.encounters import ENCOUNTER_FIELDS, null_sentinels

SCORE_SCHEMA = StructType(
    [
        StructField("model", StringType()),
        StructField("split", StringType()),
        StructField("row_id", LongType()),
        StructField("label", IntegerType()),
        StructField("score", DoubleType()),
    ]
)

TRIAL_SCHEMA = StructType(
    [
        StructField("result_id", LongType()),
        StructField("run_name", StringType()),
        StructField("feature_config", StringType()),
        StructField("model_name", StringType()),
        StructField("threshold_strategy", StringType()),
        StructField("split", StringType()),
        StructField("status", StringType()),
        StructField("error", StringType()),
    ]
    + [StructField(c, DoubleType()) for c in ["threshold", "pr_auc", "roc_auc", "recall", "precision", "f1", "accuracy"]]
    + [StructField(c, LongType()) for c in ["tn", "fp", "fn", "tp"]]
    + [
        StructField("fit_seconds", DoubleType()),
        StructField("params", MapType(StringType(), StringType())),
        StructField("logged_at", TimestampType()),
    ]
)

# Arriving records: id and arrival time, then the encounter columns without the stay id
# and the outcome.
INCOMING_SCHEMA = StructType(
    [StructField("record_id", LongType()), StructField("received_at", TimestampType())]
    + [StructField(n, t) for n, t in ENCOUNTER_FIELDS if n not in ("encounter_id", "readmitted")]
)
INCOMING_COLUMNS = [f.name for f in INCOMING_SCHEMA.fields]


def read_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row scores of earlier model runs: (model, split, row_id, label, score)."""
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{data_dir}/model_scores.parquet")


def score_rows(scores: DataFrame) -> DataFrame:
    """Distinct scored rows with a non-null score."""
    return scores.dropDuplicates(["model", "row_id"]).filter(F.col("score").isNotNull())


def held_out_splits(scores: DataFrame) -> DataFrame:
    """The recorded held-out split of each scored stay: (row_id, split).

    Every model scores the same held-out stays. Distinct pairs are found by hashing, so that only
    one row per stay is left to the smallest text, which Spark finds by sorting.
    """
    return scores.select("row_id", "split").distinct().groupBy("row_id").agg(F.min("split").alias("split"))


def read_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trial ledger, one row per ``result_id`` (rows saved twice are collapsed)."""
    raw = spark.read.schema(TRIAL_SCHEMA).parquet(f"{data_dir}/trial_results.parquet")
    return raw.dropDuplicates(["result_id"])


def read_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving records as stored (with ``?`` still as text)."""
    return spark.read.schema(INCOMING_SCHEMA).parquet(f"{data_dir}/incoming_records.parquet")


def incoming_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving records, one row per ``record_id``, ``?`` read as null."""
    return null_sentinels(read_incoming(spark, data_dir)).dropDuplicates(["record_id"])
