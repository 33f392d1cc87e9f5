"""Result files of model searches: headered CSV whose columns differ from run to run.

A file is a folder of parts, as Spark writes it. Missing values are empty and empty text is
quoted, so both survive; so do commas, quotes, line breaks and spaces around text.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from staysight.sources.scores import TRIAL_SCHEMA

#: The run that blends models: its files name the blend and have no feature configuration.
ENSEMBLE_RUN = "ensemble_search"
RESULT_COLUMNS = [
    "result_id", "feature_config", "model", "threshold_strategy", "threshold", "pr_auc", "roc_auc", "recall",
    "precision", "f1", "accuracy", "tn", "fp", "fn", "tp", "fit_seconds",
]
_TYPES = {f.name: f.dataType for f in TRIAL_SCHEMA.fields}
_FORMAT = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: What the reader takes for null in place of an empty field; no text of a result holds it.
_NULL = "\0"


def _schema(columns: tuple[str, ...]) -> StructType:
    return StructType([StructField(c, _TYPES.get(c, StringType())) for c in columns])


def save_result_files(trials: DataFrame, folder: str) -> list[str]:
    """Write one result file per run and split below ``folder``, and return their paths.

    Files leave out columns that say nothing: ``status`` and ``error`` without a failed trial.
    All files of one layout are written together.
    """
    run = F.concat_ws("-", "run_name", "split")
    name = F.concat(F.regexp_replace(run, "[^A-Za-z0-9_-]", "_"), F.lit("-"), F.sha2(F.to_json(F.struct("run_name", "split")), 256).substr(1, 8))
    rows = trials.drop("params", "logged_at").withColumn("file", name)
    layouts = rows.groupBy("file").agg((F.max("run_name") == ENSEMBLE_RUN).alias("ensemble"), F.max(F.col("status") != "ok").alias("failed"))
    files = layouts.collect()  # a row per file
    for ensemble, failed in sorted({(row["ensemble"], row["failed"]) for row in files}):
        alike = layouts.where((F.col("ensemble") == ensemble) & (F.col("failed") == failed))
        own = rows.join(alike, "file", "left_semi")
        own = own.drop("feature_config").withColumnRenamed("model_name", "ensemble_name") if ensemble else own
        own = own if failed else own.drop("status", "error")
        own.hint("rebalance", "file").write.mode("append").partitionBy("file").options(**_FORMAT, nullValue="", emptyValue='""').csv(folder)
    return [f"{folder}/file={row['file']}" for row in files]


def _header(spark: SparkSession, path: str) -> tuple[str, ...] | None:
    """The columns of a result file, or nothing if it doesn't exist."""
    try:
        return tuple(spark.read.options(**_FORMAT).csv(path).columns)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def load_result_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The successful trials of all listed files that exist, with ``source_file`` (run and split).

    Files with the same header are read together, and columns are matched by name; one that a
    file lacks is null. A file without ``status`` has successful trials only.
    """
    with ThreadPoolExecutor(8) as pool:
        headers = list(pool.map(lambda path: _header(spark, path), paths))
    tables = [spark.createDataFrame([], _schema(("run_name", "split", "status", *RESULT_COLUMNS)))]
    for header in sorted({h for h in headers if h}):
        reader = spark.read.schema(_schema(header)).options(**_FORMAT, multiLine=True, mode="FAILFAST", nullValue=_NULL, emptyValue="")
        rows = reader.csv([path for path, own in zip(paths, headers) if own == header])
        tables.append(rows.withColumn("model", F.coalesce(*[F.col(c) for c in ("model_name", "ensemble_name") if c in header])))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    kept = rows.where(F.coalesce(F.col("status") == "ok", F.lit(True)))
    return kept.select(F.concat("run_name", F.lit("/"), "split").alias("source_file"), *RESULT_COLUMNS)
