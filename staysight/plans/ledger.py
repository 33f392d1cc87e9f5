"""Trial-ledger jobs: load the model-search ledger, rank trials and summarise searches.

Ledger rows saved twice share a ``result_id`` and are collapsed to one. Top-k lists use
``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k followed by a merge
of at most k rows per partition, never a full sort.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysight.operators.scalars import with_scalars
from staysight.plans.common import output_dir
from staysight.sources.result_files import load_result_files, save_result_files
from staysight.sources.scores import read_trials

LEDGER_SQL = "ledger AS (SELECT DISTINCT ON (result_id) * FROM trial_results ORDER BY result_id)"
TRIAL_COLUMNS = [
    "result_id", "run_name", "feature_config", "model_name", "threshold_strategy", "split", "threshold",
    "pr_auc", "roc_auc", "recall", "precision", "f1", "accuracy", "tn", "fp", "fn", "tp", "fit_seconds",
    "params", "logged_at",
]


def ok_validation(ledger: DataFrame) -> DataFrame:
    return ledger.filter((F.col("status") == "ok") & (F.col("split") == "validation"))


def trial_ledger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful trials, one row per result_id, with the number of failed trials beside them."""
    ledger = read_trials(spark, data_dir)
    failed = ledger.agg(F.count_if(F.col("status") != "ok").alias("failed_total"))
    return with_scalars(ledger.filter(F.col("status") == "ok").select(*TRIAL_COLUMNS), failed)


TRIAL_LEDGER_LOAD_SQL = "WITH " + LEDGER_SQL + """
SELECT """ + ", ".join(TRIAL_COLUMNS) + """, (SELECT count(*) FROM ledger WHERE status <> 'ok') AS failed_total
FROM ledger WHERE status = 'ok'"""


def result_files_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the ledger as one result file per run and split, and load these files as one table.

    Files are written to a new folder below ``out_dir``.
    """
    folder = f"{out_dir or output_dir(spark, 'result_files', data_dir)}/{uuid.uuid4().hex}"
    return load_result_files(spark, save_result_files(read_trials(spark, data_dir), folder))


RESULT_FILES_LOAD_SQL = "WITH " + LEDGER_SQL + """
SELECT run_name || '/' || split AS source_file, result_id,
  CASE WHEN run_name <> 'ensemble_search' THEN feature_config END AS feature_config, model_name AS model,
  threshold_strategy, threshold, pr_auc, roc_auc, recall, precision, f1, accuracy, tn, fp, fn, tp, fit_seconds
FROM ledger WHERE status = 'ok'"""


def _top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    return df.orderBy(*order).limit(k)


def leaderboard(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The best validation trials by average precision, then F1."""
    order = [F.desc_nulls_last("pr_auc"), F.desc_nulls_last("f1"), F.asc("result_id")]
    best = _top(ok_validation(read_trials(spark, data_dir)), order, top)
    w = Window.orderBy(*order)
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "result_id", "run_name", "feature_config", "model_name", "threshold_strategy", "pr_auc", "f1",
    )


LEADERBOARD_SQL = "WITH " + LEDGER_SQL + """
SELECT CAST(row_number() OVER (ORDER BY pr_auc DESC NULLS LAST, f1 DESC NULLS LAST, result_id) AS INT) AS rank,
  result_id, run_name, feature_config, model_name, threshold_strategy, pr_auc, f1
FROM ledger WHERE status = 'ok' AND split = 'validation'
ORDER BY rank LIMIT 10"""


# The four ranked lists of the shortlist: (strategy filter or None, sort metrics).
SHORTLIST_LISTS = [
    (None, ["pr_auc", "f1"]),
    ("best_f1", ["f1", "pr_auc"]),
    ("max_recall_precision_ge_0.20", ["f1", "pr_auc"]),
    ("max_recall_precision_ge_0.15", ["recall", "pr_auc"]),
]


def candidate_shortlist(spark: SparkSession, data_dir: str, per_list: int = 10, cap: int = 12) -> DataFrame:
    """Up to ``cap`` validation trials for test, from four ranked lists.

    Each list is a distributed top-k; the union holds at most 4 x ``per_list`` rows, so
    the de-duplication by (configuration, learner, strategy) and the final cap run on
    that bounded table.
    """
    base = ok_validation(read_trials(spark, data_dir)).filter(F.col("model_name") != "majority")
    lists = []
    for number, (strategy, metrics) in enumerate(SHORTLIST_LISTS, start=1):
        rows = base if strategy is None else base.filter(F.col("threshold_strategy") == strategy)
        order = [F.desc_nulls_last(m) for m in metrics] + [F.asc("result_id")]
        top = _top(rows, order, per_list)
        w = Window.orderBy(*order)
        lists.append(
            top.select(
                F.lit(number).alias("list_number"),
                F.row_number().over(w).alias("__pos"),
                "result_id", "feature_config", "model_name", "threshold_strategy",
            )
        )
    union = lists[0]
    for part in lists[1:]:
        union = union.unionByName(part)
    key = ["feature_config", "model_name", "threshold_strategy"]
    first = union.withColumn(
        "__dup", F.row_number().over(Window.partitionBy(*[F.coalesce(F.col(k), F.lit("\u0000")) for k in key]).orderBy("list_number", "__pos"))
    ).filter(F.col("__dup") == 1)
    capped = first.orderBy("list_number", "__pos").limit(cap)
    return capped.select(
        F.row_number().over(Window.orderBy("list_number", "__pos")).cast("int").alias("position"),
        F.col("list_number").cast("int").alias("list_number"),
        "result_id", "feature_config", "model_name", "threshold_strategy",
    )


def _shortlist_sql() -> str:
    parts = []
    for number, (strategy, metrics) in enumerate(SHORTLIST_LISTS, start=1):
        where = "" if strategy is None else f" WHERE threshold_strategy = '{strategy}'"
        order = ", ".join(f"{m} DESC NULLS LAST" for m in metrics) + ", result_id"
        parts.append(
            f"(SELECT {number} AS list_number, row_number() OVER (ORDER BY {order}) AS pos, result_id, feature_config, "
            f"model_name, threshold_strategy FROM base{where} ORDER BY {order} LIMIT 10)"
        )
    return "WITH " + LEDGER_SQL + """,
base AS (SELECT * FROM ledger WHERE status = 'ok' AND split = 'validation' AND model_name <> 'majority'),
u AS (""" + "\nUNION ALL ".join(parts) + """),
f AS (SELECT *, row_number() OVER (PARTITION BY feature_config, model_name, threshold_strategy ORDER BY list_number, pos) AS d FROM u)
SELECT CAST(row_number() OVER (ORDER BY list_number, pos) AS INT) AS position, CAST(list_number AS INT) AS list_number,
  result_id, feature_config, model_name, threshold_strategy
FROM f WHERE d = 1 ORDER BY list_number, pos LIMIT 12"""


CANDIDATE_SHORTLIST_SQL = _shortlist_sql()


def best_per_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best validation trial of each search run (highest PR-AUC, then smaller id)."""
    rows = ok_validation(read_trials(spark, data_dir)).filter(F.col("pr_auc").isNotNull())
    best = rows.groupBy("run_name").agg(
        F.max_by(
            F.struct("result_id", "feature_config", "model_name", "threshold_strategy", "pr_auc"),
            F.struct(F.col("pr_auc"), -F.col("result_id")),
        ).alias("b")
    )
    return best.select("run_name", "b.*")


BEST_PER_STAGE_SQL = "WITH " + LEDGER_SQL + """
SELECT run_name, result_id, feature_config, model_name, threshold_strategy, pr_auc FROM (
  SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY pr_auc DESC, result_id) AS r
  FROM ledger WHERE status = 'ok' AND split = 'validation' AND pr_auc IS NOT NULL
) WHERE r = 1"""


STABILITY_KEYS = ["run_name", "feature_config", "model_name", "threshold_strategy", "split"]


def stability_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials and mean, min and max PR-AUC of each configuration, learner, strategy and split."""
    rows = read_trials(spark, data_dir).filter(F.col("status") == "ok")
    return rows.groupBy(*STABILITY_KEYS).agg(
        F.count(F.lit(1)).alias("trials"),
        F.avg("pr_auc").alias("mean_pr_auc"),
        F.min("pr_auc").alias("min_pr_auc"),
        F.max("pr_auc").alias("max_pr_auc"),
    )


STABILITY_SWEEP_SQL = "WITH " + LEDGER_SQL + """
SELECT run_name, feature_config, model_name, threshold_strategy, split, count(*) AS trials,
  avg(pr_auc) AS mean_pr_auc, min(pr_auc) AS min_pr_auc, max(pr_auc) AS max_pr_auc
FROM ledger WHERE status = 'ok' GROUP BY ALL"""
