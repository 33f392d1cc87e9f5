"""Inputs shared by the jobs: stays, the eligible cohort, the recorded split, scores."""

from __future__ import annotations

import os
import tempfile
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.session import checkpoint_dir, shuffled
from staysight.sources.encounters import eligible_stays, read_stays
from staysight.sources.scores import held_out_splits, read_model_scores, score_rows

OUTPUT_DIR_SETTING = "spark.staysight.output.dir"

# DuckDB fragments that restate the shared inputs for the SQL statements beside each job.
STAYS_SQL = """
stays AS (
  SELECT * REPLACE (
    {replacements}
  ) FROM (SELECT DISTINCT * FROM encounters)
)"""

ELIGIBLE_SQL = """
eligible AS (
  SELECT *, CASE WHEN readmitted = '<30' THEN 1 ELSE 0 END AS label
  FROM stays WHERE coalesce(discharge_disposition_id NOT IN (11, 13, 14, 19, 20, 21), true)
)"""

SPLIT_SQL = """
held AS (SELECT row_id, min(split) AS split FROM model_scores GROUP BY row_id),
labelled AS (
  SELECT e.*, coalesce(h.split, 'train') AS split
  FROM eligible e LEFT JOIN held h ON e.encounter_id = h.row_id
)"""

SCORE_ROWS_SQL = """
score_rows AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL)"""


def stays_sql() -> str:
    """The ``stays`` CTE: distinct rows with ``?`` read as null in every text column."""
    from staysight.sources.encounters import STRING_COLUMNS

    repl = ",\n    ".join(f"nullif({c}, '?') AS {c}" for c in STRING_COLUMNS)
    return STAYS_SQL.format(replacements=repl)


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(parts)


def stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stays(spark, data_dir)


def eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible stays with ``label`` (1 when readmitted within 30 days)."""
    return eligible_stays(read_stays(spark, data_dir))


def eligible_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible stays with the recorded split: held-out stays take the split their scores
    carry, every other eligible stay is ``train``.

    The split table is keyed by ``row_id`` and the stays by ``encounter_id``; both sides
    are hash-partitioned on that key by their own dedup, so the join adds no shuffle of
    the stay rows.
    """
    held = held_out_splits(read_model_scores(spark, data_dir))
    joined = eligible(spark, data_dir).join(
        shuffled(held.withColumnRenamed("row_id", "encounter_id")), "encounter_id", "left"
    )
    return joined.withColumn("split", F.coalesce(F.col("split"), F.lit("train")))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rows: model_scores rows with a non-null score."""
    return score_rows(read_model_scores(spark, data_dir))


def output_dir(spark: SparkSession, name: str, source: str = "") -> str:
    """Where a job that persists a table writes it.

    Each ``source`` folder has a place of its own: a rerun on the same data replaces or
    resumes its table, and tables of other data stay readable.

    The session setting ``spark.staysight.output.dir`` wins; otherwise a folder beside
    the shared checkpoint folder; in local mode only, a fresh temporary folder.
    """
    if source:
        name = f"{name}-{zlib.crc32(source.rstrip('/').encode()):08x}"
    base = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if not base:
        ckpt = checkpoint_dir(spark)
        if ckpt:
            base = ckpt.rstrip("/") + "/staysight-output"
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {OUTPUT_DIR_SETTING} or spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="staysight-")
    return os.path.join(base, name) if "://" not in base else f"{base.rstrip('/')}/{name}"
