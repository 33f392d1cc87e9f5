"""Evaluation jobs over saved per-row scores (``model_scores``).

Every job evaluates all models and splits in one pass; groups are ``(model, split)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.operators import metrics as M
from staysight.operators.ranking import row_positions, running_totals
from staysight.operators.sampling import hash_rank
from staysight.operators.scalars import with_scalars
from staysight.plans.common import SCORE_ROWS_SQL, scores, stays, with_ctes
from staysight.session import cut_lineage

GROUP = ["model", "split"]
LIFT_FRACTIONS = [0.01, 0.05, 0.10, 0.20]

CURVE_SQL = SCORE_ROWS_SQL + """,
dist AS (
  SELECT model, split, score AS threshold, sum(label) AS pos, count(*) - sum(label) AS neg
  FROM score_rows GROUP BY ALL
),
curve AS (
  SELECT *,
    sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
    sum(pos) OVER (PARTITION BY model, split) AS P,
    sum(neg) OVER (PARTITION BY model, split) AS N
  FROM dist
  WINDOW w AS (PARTITION BY model, split ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING)
)"""


def _curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.score_curve(scores(spark, data_dir), GROUP)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative true and false positives, precision and recall at each distinct score."""
    return M.pr_curve(_curve(spark, data_dir), GROUP)


PR_CURVE_SQL = with_ctes(CURVE_SQL) + """
SELECT model, split, threshold, tp, fp, tp / (tp + fp) AS precision,
       CASE WHEN P > 0 THEN tp / P END AS recall
FROM curve"""


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.curve_summary(_curve(spark, data_dir), GROUP)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision per model and split (null without positives)."""
    return _summary(spark, data_dir).select(*GROUP, "average_precision")


AVERAGE_PRECISION_SQL = with_ctes(CURVE_SQL) + """
SELECT model, split,
       CASE WHEN max(P) > 0 THEN sum(pos / P * tp / (tp + fp)) END AS average_precision
FROM curve GROUP BY ALL"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per model and split, ties counting one half."""
    return _summary(spark, data_dir).select(*GROUP, "roc_auc")


ROC_AUC_SQL = with_ctes(CURVE_SQL) + """
SELECT model, split,
       CASE WHEN max(P) > 0 AND max(N) > 0
            THEN sum(neg * ((tp - pos) + pos / 2.0)) / (max(P) * max(N)) END AS roc_auc
FROM curve GROUP BY ALL"""


def trapezoid_pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoidal area under the PR curve from (recall 0, precision 1)."""
    return _summary(spark, data_dir).select(*GROUP, "trapezoid_pr_auc")


TRAPEZOID_PR_AUC_SQL = with_ctes(CURVE_SQL) + """
SELECT model, split,
  CASE WHEN max(P) > 0 THEN sum(pos / P * (tp / (tp + fp) +
    CASE WHEN tp - pos + fp - neg = 0 THEN 1.0 ELSE (tp - pos) / (tp - pos + fp - neg) END) / 2.0) END
  AS trapezoid_pr_auc
FROM curve GROUP BY ALL"""


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and metrics at 0.5 with average precision and ROC AUC."""
    rows = scores(spark, data_dir)
    at_half = M.confusion(rows, GROUP, F.lit(0.5))
    summary = M.curve_summary(M.score_curve(rows, GROUP), GROUP)
    return at_half.join(summary, GROUP).select(
        *GROUP,
        F.lit(0.5).alias("threshold"),
        "tn",
        "fp",
        "fn",
        "tp",
        "precision",
        "recall",
        "f1",
        "accuracy",
        F.col("average_precision").alias("pr_auc"),
        "roc_auc",
    )


THRESHOLD_METRICS_SQL = with_ctes(CURVE_SQL) + """,
summary AS (
  SELECT model, split,
    CASE WHEN max(P) > 0 THEN sum(pos / P * tp / (tp + fp)) END AS pr_auc,
    CASE WHEN max(P) > 0 AND max(N) > 0
         THEN sum(neg * ((tp - pos) + pos / 2.0)) / (max(P) * max(N)) END AS roc_auc
  FROM curve GROUP BY ALL
),
counts AS (
  SELECT model, split,
    count(*) FILTER (WHERE score < 0.5 AND label = 0) AS tn,
    count(*) FILTER (WHERE score >= 0.5 AND label = 0) AS fp,
    count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn,
    count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp
  FROM score_rows GROUP BY ALL
)
SELECT c.model, c.split, 0.5 AS threshold, tn, fp, fn, tp,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
  (tp + tn) / (tp + tn + fp + fn) AS accuracy, pr_auc, roc_auc
FROM counts c JOIN summary s USING (model, split)"""


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thresholds of the six strategies per model and split."""
    return M.best_thresholds(_curve(spark, data_dir), GROUP)


_BEST_SQL = """,
scored AS (
  SELECT *, CASE WHEN 2 * tp + fp + (P - tp) > 0 THEN 2 * tp / (2 * tp + fp + (P - tp)) ELSE 0 END AS f1,
            CASE WHEN 5 * tp + fp + 4 * (P - tp) > 0 THEN 5 * tp / (5 * tp + fp + 4 * (P - tp)) ELSE 0 END AS f2,
            tp / (tp + fp) AS prec
  FROM curve
),
best AS (
  SELECT model, split, 'default_0.5' AS strategy, 0.5 AS threshold FROM scored GROUP BY ALL
  UNION ALL SELECT model, split, 'best_f1', arg_max(threshold, (f1, -threshold)) FROM scored GROUP BY ALL
  UNION ALL SELECT model, split, 'best_f2', arg_max(threshold, (f2, -threshold)) FROM scored GROUP BY ALL
  UNION ALL SELECT model, split, 'max_recall_precision_ge_0.12', min(threshold) FILTER (WHERE prec >= 0.12) FROM scored GROUP BY ALL
  UNION ALL SELECT model, split, 'max_recall_precision_ge_0.15', min(threshold) FILTER (WHERE prec >= 0.15) FROM scored GROUP BY ALL
  UNION ALL SELECT model, split, 'max_recall_precision_ge_0.20', min(threshold) FILTER (WHERE prec >= 0.20) FROM scored GROUP BY ALL
)"""

BEST_THRESHOLDS_SQL = with_ctes(CURVE_SQL) + _BEST_SQL + """
SELECT * FROM best WHERE threshold IS NOT NULL"""


def threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test metrics at the thresholds each model chose on validation.

    The threshold table holds at most six rows per model, so it is broadcast to the score
    rows and the metrics are one grouped aggregate over (model, split, strategy).
    """
    rows = scores(spark, data_dir)
    curve = M.score_curve(rows.filter(F.col("split") == "validation"), ["model"])
    chosen = M.best_thresholds(curve, ["model"])
    joined = rows.join(F.broadcast(chosen), "model")
    report = M.confusion(joined, [*GROUP, "strategy", "threshold"], F.col("threshold"))
    return report.select(
        *GROUP, "strategy", "threshold", "tn", "fp", "fn", "tp", "precision", "recall", "f1", "accuracy"
    )


THRESHOLD_REPORT_SQL = with_ctes(
    SCORE_ROWS_SQL
    + """,
dist AS (
  SELECT model, 'validation' AS split, score AS threshold, sum(label) AS pos, count(*) - sum(label) AS neg
  FROM score_rows WHERE split = 'validation' GROUP BY ALL
),
curve AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
    sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N
  FROM dist WINDOW w AS (PARTITION BY model ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING)
)"""
) + _BEST_SQL + """,
counts AS (
  SELECT r.model, r.split, b.strategy, b.threshold,
    count(*) FILTER (WHERE score < b.threshold AND label = 0) AS tn,
    count(*) FILTER (WHERE score >= b.threshold AND label = 0) AS fp,
    count(*) FILTER (WHERE score < b.threshold AND label = 1) AS fn,
    count(*) FILTER (WHERE score >= b.threshold AND label = 1) AS tp
  FROM score_rows r JOIN best b ON r.model = b.model
  WHERE b.threshold IS NOT NULL GROUP BY ALL
)
SELECT model, split, strategy, threshold, tn, fp, fn, tp,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
  (tp + tn) / (tp + tn + fp + fn) AS accuracy
FROM counts"""


def _validation_best_f1(rows: DataFrame) -> DataFrame:
    """Per model: the validation best-F1 threshold and its F1 (ties to the lowest)."""
    curve = M.score_curve(rows.filter(F.col("split") == "validation"), ["model"])
    fn = F.col("P") - F.col("tp")
    f1 = M.f_beta_counts(F.col("tp"), F.col("fp"), fn, 1.0)
    best = curve.groupBy("model").agg(
        F.max_by(F.struct(F.col("threshold"), f1.alias("f1")), F.struct(f1, -F.col("threshold"))).alias("b")
    )
    return best.select("model", F.col("b.threshold").alias("threshold"), F.col("b.f1").alias("selected_validation_f1"))


def selected_on_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics at each model's validation best-F1 threshold."""
    rows = scores(spark, data_dir)
    chosen = _validation_best_f1(rows)
    test = rows.filter(F.col("split") == "test").join(chosen, "model")
    report = M.confusion(test, ["model", "threshold", "selected_validation_f1"], F.col("threshold"))
    return report.select(
        "model", "threshold", "selected_validation_f1", "tn", "fp", "fn", "tp", "precision", "recall", "f1"
    )


SELECTED_ON_TEST_SQL = with_ctes(
    SCORE_ROWS_SQL
    + """,
dist AS (
  SELECT model, score AS threshold, sum(label) AS pos, count(*) - sum(label) AS neg
  FROM score_rows WHERE split = 'validation' GROUP BY ALL
),
curve AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY model) AS P
  FROM dist WINDOW w AS (PARTITION BY model ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING)
),
f AS (SELECT *, CASE WHEN 2 * tp + fp + (P - tp) > 0 THEN 2 * tp / (2 * tp + fp + (P - tp)) ELSE 0 END AS f1 FROM curve),
best AS (
  SELECT model, arg_max(threshold, (f1, -threshold)) AS threshold, max(f1) AS selected_validation_f1
  FROM f GROUP BY model
),
counts AS (
  SELECT b.model, b.threshold, b.selected_validation_f1,
    count(*) FILTER (WHERE score < b.threshold AND label = 0) AS tn,
    count(*) FILTER (WHERE score >= b.threshold AND label = 0) AS fp,
    count(*) FILTER (WHERE score < b.threshold AND label = 1) AS fn,
    count(*) FILTER (WHERE score >= b.threshold AND label = 1) AS tp
  FROM score_rows r JOIN best b ON r.model = b.model WHERE r.split = 'test' GROUP BY ALL
)"""
) + """
SELECT model, threshold, selected_validation_f1, tn, fp, fn, tp,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1
FROM counts"""


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed readmission rate against mean score per score decile of each model and split.

    Shows whether saved scores can serve as probabilities. A row's decile follows from the
    share of its group that scores strictly below it, so tied scores stay together.
    """
    rows = scores(spark, data_dir)
    tied = rows.groupBy(*GROUP, "score").agg(F.count(F.lit(1)).alias("rows"), F.sum("label").alias("positives"))
    placed = running_totals(tied, GROUP, ["score"], {"below": "rows"}, include_current=False)
    sizes = tied.groupBy(*GROUP).agg(F.sum("rows").alias("n"))
    decile = F.expr("cast(1 + (10 * below) div n as int)").alias("decile")
    deciles = placed.join(sizes, GROUP).groupBy(*GROUP, decile).agg(
        F.sum("rows").alias("rows"), F.sum("positives").alias("positives"), F.sum(F.col("score") * F.col("rows")).alias("total")
    )
    return deciles.select(
        *GROUP, "decile", "rows", "positives", (F.col("total") / F.col("rows")).alias("mean_score"), (F.col("positives") / F.col("rows")).alias("observed_rate")
    )


CALIBRATION_REPORT_SQL = with_ctes(
    SCORE_ROWS_SQL
    + """,
placed AS (
  SELECT *, rank() OVER (PARTITION BY model, split ORDER BY score) - 1 AS below, count(*) OVER (PARTITION BY model, split) AS n
  FROM score_rows
)"""
) + """
SELECT model, split, (1 + (10 * below) // n)::INT AS decile, count(*) AS rows, sum(label)::BIGINT AS positives,
  avg(score) AS mean_score, sum(label) / count(*) AS observed_rate
FROM placed GROUP BY ALL"""


def patient_level_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift at the top 1, 5, 10 and 20% of patients, each counted once by the highest-scored stay.

    Follow-up is organised per patient, while lift over stays counts busy patients many times.
    """
    owners = stays(spark, data_dir).select(F.col("encounter_id").alias("row_id"), "patient_nbr")
    best = F.min(F.struct((-F.col("score")).alias("order"), "row_id", "label", "score")).alias("best")
    patients = scores(spark, data_dir).join(owners, "row_id").groupBy(*GROUP, "patient_nbr").agg(best).select(*GROUP, "best.row_id", "best.score", "best.label")
    patients = cut_lineage(patients)
    sizes = patients.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("patients"))
    lifted = M.lift(patients, GROUP, "row_id", LIFT_FRACTIONS).join(sizes, GROUP)
    return lifted.select(*GROUP, "top_fraction", "patients", *[c for c in lifted.columns if c not in (*GROUP, "top_fraction", "patients")])


def lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positives captured in the top 1, 5, 10 and 20% of each model and split.

    The top k rows by (score desc, row_id asc) come from exact distributed positions, so
    a tie spanning the cut (a constant-score model) is split by row id, and no group goes
    through one task.
    """
    rows = scores(spark, data_dir).select(*GROUP, "row_id", "score", "label")
    return M.lift(rows, GROUP, "row_id", LIFT_FRACTIONS)


LIFT_TABLE_SQL = with_ctes(
    SCORE_ROWS_SQL
    + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model, split ORDER BY score DESC, row_id) AS pos,
         count(*) OVER (PARTITION BY model, split) AS n,
         sum(label) OVER (PARTITION BY model, split) AS P
  FROM score_rows
),
fr AS (SELECT unnest([0.01, 0.05, 0.10, 0.20]::DOUBLE[]) AS top_fraction),
cut AS (
  SELECT r.*, f.top_fraction, greatest(1, ceil(r.n * f.top_fraction))::BIGINT AS k
  FROM ranked r CROSS JOIN fr f
)"""
) + """
SELECT model, split, top_fraction, max(k) AS n_flagged,
  sum(CASE WHEN pos <= k THEN label ELSE 0 END)::BIGINT AS positives_captured,
  sum(CASE WHEN pos <= k THEN label ELSE 0 END) / max(k) AS precision_at_k,
  CASE WHEN max(P) > 0 THEN sum(CASE WHEN pos <= k THEN label ELSE 0 END) / max(P) END AS recall_at_k,
  max(P) / max(n) AS base_rate,
  CASE WHEN max(P) > 0 THEN (sum(CASE WHEN pos <= k THEN label ELSE 0 END) / max(k)) / (max(P) / max(n)) END AS lift
FROM cut GROUP BY model, split, top_fraction"""


def ordinal_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """(position - 1) / (n - 1) by ascending score then row id; 0 for a single row."""
    rows = scores(spark, data_dir).select(*GROUP, "row_id", "score")
    positioned = row_positions(rows, GROUP, "score", "row_id")
    totals = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"))
    return positioned.join(totals, GROUP).select(
        *GROUP,
        "row_id",
        F.when(F.col("n") > 1, (F.col("position") - 1) / (F.col("n") - 1)).otherwise(0.0).alias("percentile"),
    )


ORDINAL_PERCENTILE_SQL = with_ctes(SCORE_ROWS_SQL) + """
SELECT model, split, row_id,
  CASE WHEN count(*) OVER g > 1
       THEN (row_number() OVER (PARTITION BY model, split ORDER BY score, row_id) - 1) / (count(*) OVER g - 1)
       ELSE 0.0 END AS percentile
FROM score_rows WINDOW g AS (PARTITION BY model, split)"""


def average_percentiles(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add ``percentile`` = average rank / n within each group (ties share their mean rank)."""
    distinct = rows.groupBy(*group_cols, "score").agg(F.count(F.lit(1)).alias("__t"))
    before = running_totals(distinct, group_cols, ["score"], {"__lower": "__t"}, include_current=False)
    totals = rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__n"))
    ranks = before.join(totals, group_cols).select(
        *group_cols,
        "score",
        ((F.col("__lower") + (F.col("__t") + 1) / 2.0) / F.col("__n")).alias("percentile"),
    )
    return rows.join(ranks, [*group_cols, "score"])


def average_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-rank percentile of each score within its model and split."""
    rows = scores(spark, data_dir).select(*GROUP, "row_id", "score")
    return average_percentiles(rows, GROUP).select(*GROUP, "row_id", "percentile")


AVERAGE_PERCENTILE_SQL = with_ctes(SCORE_ROWS_SQL) + """
SELECT model, split, row_id,
  (rank() OVER (PARTITION BY model, split ORDER BY score)
   + (count(*) OVER (PARTITION BY model, split, score) - 1) / 2.0)
  / count(*) OVER (PARTITION BY model, split) AS percentile
FROM score_rows"""


def score_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 x share of the model's validation scores at or below each test score.

    Validation score counts and test scores are merged into one ordered list per model
    (validation first at equal scores); a running count then answers every test row.
    """
    rows = scores(spark, data_dir)
    val = (
        rows.filter(F.col("split") == "validation")
        .groupBy("model", "score")
        .agg(F.count(F.lit(1)).alias("__c"))
        .withColumn("__kind", F.lit(0))
    )
    test = rows.filter(F.col("split") == "test")
    probes = test.select("model", "score").distinct().withColumn("__c", F.lit(0).cast("long")).withColumn("__kind", F.lit(1))
    merged = running_totals(val.unionByName(probes), ["model"], ["score", "__kind"], {"__le": "__c"})
    at_or_below = merged.filter(F.col("__kind") == 1).select("model", "score", "__le")
    n_val = val.groupBy("model").agg(F.sum("__c").alias("__nv"))
    out = test.join(at_or_below, ["model", "score"]).join(n_val, "model", "left")
    return out.select(
        "model",
        "row_id",
        "score",
        F.when(F.col("__nv") > 0, 100.0 * F.col("__le") / F.col("__nv")).alias("percentile"),
    )


SCORE_PERCENTILE_SQL = with_ctes(SCORE_ROWS_SQL) + """
SELECT t.model, t.row_id, t.score,
  CASE WHEN (SELECT count(*) FROM score_rows v WHERE v.model = t.model AND v.split = 'validation') > 0
    THEN 100.0 * (SELECT count(*) FROM score_rows v WHERE v.model = t.model AND v.split = 'validation' AND v.score <= t.score)
         / (SELECT count(*) FROM score_rows v WHERE v.model = t.model AND v.split = 'validation') END AS percentile
FROM score_rows t WHERE t.split = 'test'"""


def balanced_evaluation(spark: SparkSession, data_dir: str, seed: int = 37) -> DataFrame:
    """Each model on a 50/50 test subset at its validation best-F1 threshold.

    The subset keeps every test positive and draws as many test negatives by a seeded
    hash rank (all of them when there are fewer).
    """
    rows = scores(spark, data_dir)
    chosen = _validation_best_f1(rows).drop("selected_validation_f1")
    test = rows.filter(F.col("split") == "test")
    positives = test.groupBy("model").agg(F.sum("label").alias("__p"))
    negatives = hash_rank(test.filter(F.col("label") == 0), ["model"], "row_id", seed)
    kept_neg = negatives.join(positives, "model").filter(F.col("__rank") <= F.col("__p")).drop("__rank", "__p")
    subset = test.filter(F.col("label") == 1).unionByName(kept_neg).join(chosen, "model")
    hit = F.col("score") >= F.col("threshold")
    y = F.col("label") == 1
    return subset.groupBy("model", "threshold").agg(
        F.count_if(y).alias("positives"),
        F.count_if(~y).alias("negatives"),
        F.count_if(hit & y).alias("tp"),
        F.count_if(~hit & y).alias("fn"),
        F.count_if(hit & ~y).alias("fp"),
        F.count_if(~hit & ~y).alias("tn"),
    )


def score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per (split, row_id) with one score column per model.

    Model names become columns, so they are read first (a small distinct over one
    column); the alignment itself is one conditional aggregate keyed by row.
    """
    raw = spark.read.parquet(f"{data_dir}/model_scores.parquet").dropDuplicates(["model", "row_id"])
    names = sorted(r["model"] for r in raw.select("model").distinct().collect())
    return raw.groupBy("split", "row_id").agg(
        F.max("label").alias("label"),
        *[F.max(F.when(F.col("model") == m, F.col("score"))).alias(m) for m in names],
    )


def _member_count(rows: DataFrame) -> DataFrame:
    return rows.select(F.countDistinct("model").alias("__members"))


def mean_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row mean of all models' scores, for rows every model scored."""
    raw = spark.read.parquet(f"{data_dir}/model_scores.parquet").dropDuplicates(["model", "row_id"])
    members = _member_count(raw)
    per_row = raw.filter(F.col("score").isNotNull()).groupBy("split", "row_id").agg(
        F.max("label").alias("label"), F.count(F.lit(1)).alias("__k"), F.avg("score").alias("score")
    )
    return with_scalars(per_row, members).filter(F.col("__k") == F.col("__members")).select(
        "split", "row_id", "label", "score"
    )


MEAN_BLEND_SQL = """
WITH r AS (SELECT DISTINCT * FROM model_scores),
m AS (SELECT count(DISTINCT model) AS k FROM r)
SELECT split, row_id, max(label) AS label, avg(score) AS score
FROM r WHERE score IS NOT NULL GROUP BY split, row_id
HAVING count(*) = (SELECT k FROM m)"""


def _model_average_precision(rows: DataFrame, split: str) -> DataFrame:
    curve = M.score_curve(rows.filter(F.col("split") == split), ["model"])
    return M.curve_summary(curve, ["model"]).select("model", "average_precision")


def weighted_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row mean of model scores weighted by each model's validation average precision."""
    raw = spark.read.parquet(f"{data_dir}/model_scores.parquet").dropDuplicates(["model", "row_id"])
    members = _member_count(raw)
    rows = raw.filter(F.col("score").isNotNull())
    weights = _model_average_precision(rows, "validation").withColumnRenamed("average_precision", "__w")
    per_row = rows.join(F.broadcast(weights), "model").groupBy("split", "row_id").agg(
        F.max("label").alias("label"),
        F.count(F.lit(1)).alias("__k"),
        (F.sum(F.col("__w") * F.col("score")) / F.sum("__w")).alias("score"),
    )
    return with_scalars(per_row, members).filter(F.col("__k") == F.col("__members")).select(
        "split", "row_id", "label", "score"
    )


_AP_OF = """
CASE WHEN max(P) > 0 THEN sum(pos / P * tp / (tp + fp)) END"""

WEIGHTED_BLEND_SQL = """
WITH r AS (SELECT DISTINCT * FROM model_scores),
m AS (SELECT count(DISTINCT model) AS k FROM r),
s AS (SELECT * FROM r WHERE score IS NOT NULL),
d AS (SELECT model, score AS t, sum(label) AS pos, count(*) - sum(label) AS neg FROM s WHERE split = 'validation' GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER (PARTITION BY model ORDER BY t DESC ROWS UNBOUNDED PRECEDING) AS tp,
             sum(neg) OVER (PARTITION BY model ORDER BY t DESC ROWS UNBOUNDED PRECEDING) AS fp,
             sum(pos) OVER (PARTITION BY model) AS P FROM d),
w AS (SELECT model, """ + _AP_OF + """ AS w FROM c GROUP BY model)
SELECT split, row_id, max(label) AS label, sum(w * score) / sum(w) AS score
FROM s JOIN w USING (model) GROUP BY split, row_id HAVING count(*) = (SELECT k FROM m)"""


def rank_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row mean of members' average-rank percentiles within each split."""
    raw = spark.read.parquet(f"{data_dir}/model_scores.parquet").dropDuplicates(["model", "row_id"])
    members = _member_count(raw)
    rows = raw.filter(F.col("score").isNotNull())
    pct = average_percentiles(rows.select(*GROUP, "row_id", "label", "score"), GROUP)
    per_row = pct.groupBy("split", "row_id").agg(
        F.max("label").alias("label"), F.count(F.lit(1)).alias("__k"), F.avg("percentile").alias("score")
    )
    return with_scalars(per_row, members).filter(F.col("__k") == F.col("__members")).select(
        "split", "row_id", "label", "score"
    )


RANK_BLEND_SQL = """
WITH r AS (SELECT DISTINCT * FROM model_scores),
m AS (SELECT count(DISTINCT model) AS k FROM r),
s AS (SELECT * FROM r WHERE score IS NOT NULL),
p AS (
  SELECT *, (rank() OVER (PARTITION BY model, split ORDER BY score)
            + (count(*) OVER (PARTITION BY model, split, score) - 1) / 2.0)
            / count(*) OVER (PARTITION BY model, split) AS pct
  FROM s
)
SELECT split, row_id, max(label) AS label, avg(pct) AS score
FROM p GROUP BY split, row_id HAVING count(*) = (SELECT k FROM m)"""


def score_sink_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rows as given (null scores kept), one per (model, row_id)."""
    return spark.read.parquet(f"{data_dir}/model_scores.parquet").dropDuplicates(["model", "row_id"]).select(
        "model", "split", "row_id", "label", "score"
    )

