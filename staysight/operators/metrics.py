"""Ranking and threshold metrics over score tables, for any number of groups at once.

Every function takes a table with ``score`` (double) and ``label`` (0/1) plus the group
columns, and evaluates all groups in one job. Curve metrics work on the *distinct-score
curve*: one row per group and distinct score with the counts at that score and the
running true/false positives at ``score >= t``. The running sums come from
:func:`staysight.operators.ranking.running_totals`, so no group is funnelled through a
single task.

Definitions (``P``/``N`` positives/negatives of a group):

* average precision  = sum over distinct scores, descending, of recall step x precision;
* ROC AUC            = P(positive outranks negative), ties counting one half;
* trapezoidal PR AUC = trapezoids from (recall 0, precision 1) through the curve.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysight.operators.ranking import row_positions, running_totals
from staysight.operators.scalars import with_scalars

# The threshold strategies, in report order, with their precision floors.
PRECISION_FLOORS = [0.12, 0.15, 0.20]
STRATEGIES = ["default_0.5", "best_f1", "best_f2"] + [
    f"max_recall_precision_ge_{f:.2f}" for f in PRECISION_FLOORS
]


def safe_ratio(num: Column, den: Column, default: Column | float | None = 0.0) -> Column:
    """``num / den`` as a double, ``default`` when the denominator is 0."""
    fallback = default if isinstance(default, Column) else F.lit(default).cast("double")
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(fallback)


def score_curve(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """The distinct-score curve of each group.

    Columns: groups, ``threshold``, ``pos``/``neg`` at that score, ``tp``/``fp`` at
    ``score >= threshold``, and the group totals ``P`` and ``N``. Groups are few (models,
    splits, blends), so their totals are broadcast and no group is dealt to one task.
    """
    label = F.coalesce(F.col("label"), F.lit(0)).cast("long")
    labelled = rows.select(*group_cols, F.col("score").alias("threshold"), label.alias("__y"))
    distinct = labelled.groupBy(*group_cols, "threshold").agg(
        F.sum("__y").alias("pos"), F.sum(1 - F.col("__y")).alias("neg")
    )
    curve = running_totals(
        distinct, group_cols, ["threshold"], {"tp": "pos", "fp": "neg"}, descending=True
    )
    totals = labelled.groupBy(*group_cols).agg(
        F.sum("__y").alias("P"), F.sum(1 - F.col("__y")).alias("N")
    )
    return curve.join(F.broadcast(totals), group_cols) if group_cols else with_scalars(curve, totals)


def pr_curve(curve: DataFrame, group_cols: list[str]) -> DataFrame:
    """Precision and recall at each distinct score."""
    return curve.select(
        *group_cols,
        "threshold",
        "tp",
        "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"),
    )


def _previous_precision() -> Column:
    tp_prev = F.col("tp") - F.col("pos")
    fp_prev = F.col("fp") - F.col("neg")
    return F.when(tp_prev + fp_prev == 0, F.lit(1.0)).otherwise(tp_prev / (tp_prev + fp_prev))


def curve_summary(curve: DataFrame, group_cols: list[str]) -> DataFrame:
    """Average precision, ROC AUC and trapezoidal PR AUC per group."""
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    step = F.col("pos") / F.col("P")
    ap = F.sum(step * precision)
    roc = F.sum(F.col("neg") * ((F.col("tp") - F.col("pos")) + F.col("pos") / 2.0))
    trapezoid = F.sum(step * (precision + _previous_precision()) / 2.0)
    agg = curve.groupBy(*group_cols).agg(
        F.first("P").alias("P"),
        F.first("N").alias("N"),
        ap.alias("__ap"),
        roc.alias("__roc"),
        trapezoid.alias("__trap"),
    )
    return agg.select(
        *group_cols,
        "P",
        "N",
        F.when(F.col("P") > 0, F.col("__ap")).alias("average_precision"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("__roc") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("__trap")).alias("trapezoid_pr_auc"),
    )


def f_beta_counts(tp: Column, fp: Column, fn: Column, beta: float) -> Column:
    """F-beta from counts, 0 on a zero denominator (ties compare exactly)."""
    b2 = beta * beta
    num = (1 + b2) * tp
    den = (1 + b2) * tp + b2 * fn + fp
    return safe_ratio(num, den)


def best_thresholds(curve: DataFrame, group_cols: list[str]) -> DataFrame:
    """Thresholds per group for the six strategies (long form: strategy, threshold).

    Best F1/F2 ties go to the lowest threshold; a precision floor picks the lowest
    threshold meeting it and yields no row when none does.
    """
    fn = F.col("P") - F.col("tp")
    f1 = f_beta_counts(F.col("tp"), F.col("fp"), fn, 1.0)
    f2 = f_beta_counts(F.col("tp"), F.col("fp"), fn, 2.0)
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    aggs = [
        F.max_by("threshold", F.struct(f1, -F.col("threshold"))).alias("best_f1"),
        F.max_by("threshold", F.struct(f2, -F.col("threshold"))).alias("best_f2"),
    ] + [
        F.min(F.when(precision >= floor, F.col("threshold"))).alias(f"max_recall_precision_ge_{floor:.2f}")
        for floor in PRECISION_FLOORS
    ]
    wide = curve.groupBy(*group_cols).agg(*aggs).withColumn("default_0.5", F.lit(0.5))
    stack = ", ".join(f"'{s}', `{s}`" for s in STRATEGIES)
    long = wide.select(*group_cols, F.expr(f"stack({len(STRATEGIES)}, {stack}) as (strategy, threshold)"))
    return long.filter(F.col("threshold").isNotNull())


def confusion(rows: DataFrame, group_cols: list[str], threshold: Column) -> DataFrame:
    """Confusion counts and threshold metrics per group, predicting 1 at score >= threshold."""
    y = F.coalesce(F.col("label"), F.lit(0)) == 1
    hit = F.col("score") >= threshold
    counts = rows.groupBy(*group_cols).agg(
        F.count_if(~hit & ~y).alias("tn"),
        F.count_if(hit & ~y).alias("fp"),
        F.count_if(~hit & y).alias("fn"),
        F.count_if(hit & y).alias("tp"),
    )
    return with_rates(counts)


def with_rates(counts: DataFrame) -> DataFrame:
    """Add precision, recall, F1 and accuracy to tn/fp/fn/tp columns (0 on zero denominators)."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        "*",
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        safe_ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
    )


def lift(rows: DataFrame, group_cols: list[str], tie_col: str, fractions: list[float]) -> DataFrame:
    """Positives captured in the top ``max(1, ceil(n f))`` rows of each group, for each f.

    Rows are ranked by score descending, ties by ``tie_col`` ascending, with exact
    distributed positions. Columns: groups, top_fraction, n_flagged, positives_captured,
    precision_at_k, recall_at_k (null without positives), base_rate, lift (null at base
    rate 0).
    """
    positioned = row_positions(rows, group_cols, "score", tie_col, descending=True)
    totals = rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("P"))
    cuts = totals.select(
        "*", *[F.greatest(F.lit(1), F.ceil(F.col("n") * F.lit(f))).alias(f"k{i}") for i, f in enumerate(fractions)]
    )
    joined = positioned.join(cuts, group_cols)
    captured = joined.groupBy(*group_cols, "n", "P", *[f"k{i}" for i in range(len(fractions))]).agg(
        *[
            F.sum(F.when(F.col("position") <= F.col(f"k{i}"), F.col("label")).otherwise(0)).alias(f"c{i}")
            for i in range(len(fractions))
        ]
    )
    stack = ", ".join(f"{f}D, k{i}, c{i}" for i, f in enumerate(fractions))
    long = captured.select(
        *group_cols, "n", "P",
        F.expr(f"stack({len(fractions)}, {stack}) as (top_fraction, n_flagged, positives_captured)"),
    )
    base_rate = F.col("P") / F.col("n")
    precision = F.col("positives_captured") / F.col("n_flagged")
    return long.select(
        *group_cols,
        "top_fraction",
        F.col("n_flagged").cast("long").alias("n_flagged"),
        F.col("positives_captured").cast("long").alias("positives_captured"),
        precision.alias("precision_at_k"),
        F.when(F.col("P") > 0, F.col("positives_captured") / F.col("P")).alias("recall_at_k"),
        base_rate.alias("base_rate"),
        F.when(base_rate != 0, precision / base_rate).alias("lift"),
    )
