"""Learner jobs: fit MLlib models on training stays and score the held-out stays.

Training rows are eligible stays outside the recorded held-out split; validation and
test stays keep the split their saved scores carry. Every learner reads the same model
matrix (base features plus prior-outcome history, encoded by fitted state from training
rows only) and returns per-row scores ``(encounter_id, split, label, score)``, which the
evaluation operators turn into metrics in one grouped job.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.operators import metrics as Mx
from staysight.operators.boosting import BoostedTrees, fit_boosted
from staysight.operators.neighbours import distinct_vectors, inverse_distance_vote, nearest
from staysight.operators.sampling import downsample_negatives, seeded_hash
from staysight.operators.scalars import with_scalars
from staysight.operators.stumps import boost_stumps, fit_steps, score_stumps, with_codes
from staysight.plans.common import ELIGIBLE_SQL, SPLIT_SQL, eligible_with_split, stays_sql, with_ctes
from staysight.plans.encoders import categorical_and_numeric, prepare_matrix
from staysight.plans.features import FINAL_CONFIG, feature_table
from staysight.plans.history import PRIOR_OUTCOME_COLUMNS, history_frame
from staysight.session import cut_lineage, shuffled, stored
from staysight.sources.encounters import COUNT_COLUMNS

SCORE_COLUMNS = ["encounter_id", "split", "label", "score"]
SEED = 37


# ---------------------------------------------------------------- shared inputs


def learner_table(cohort: DataFrame) -> DataFrame:
    """Base features of the final configuration plus the prior-outcome history columns."""
    base = feature_table(cohort, FINAL_CONFIG, None)
    hist = history_frame(cohort).select("encounter_id", *PRIOR_OUTCOME_COLUMNS)
    return base.join(shuffled(hist), "encounter_id", "left")


def learner_matrix(
    spark: SparkSession, data_dir: str, *, encoding: str = "ordinal", scale: bool = False
) -> tuple[DataFrame, list[str]]:
    """The encoded model matrix of eligible stays, materialised once for repeated fits."""
    table = stored(learner_table(stored(eligible_with_split(spark, data_dir))))
    cat, num = categorical_and_numeric(table)
    matrix, names = prepare_matrix(table, cat, num, encoding=encoding, scale=scale)
    return stored(matrix.select("encounter_id", "split", "label", "features")), names


def balanced_weights(df: DataFrame, label: str = "label", out: str = "weight") -> DataFrame:
    """Add n / (2 n_class) sample weights (class counts from one small aggregate)."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n = sum(counts.values())
    w = {k: n / (2.0 * v) for k, v in counts.items()}
    expr = F.lit(1.0)
    for k, v in w.items():
        expr = F.when(F.col(label) == k, F.lit(v)).otherwise(expr)
    return df.withColumn(out, expr)


def positive_probability(model, df: DataFrame) -> DataFrame:
    """Held-out rows with ``score`` = the model's positive-class probability."""
    pred = model.transform(df)
    return pred.select(*[c for c in SCORE_COLUMNS if c != "score"], vector_to_array("probability")[1].alias("score"))


def _split(matrix: DataFrame) -> tuple[DataFrame, DataFrame]:
    return matrix.filter(F.col("split") == "train"), matrix.filter(F.col("split") != "train")


def _max_bins(matrix: DataFrame, names: list[str]) -> int:
    """Tree bins: at least 32, and more than the largest category count of the indexed
    (nominal) features, read from the assembled vector's metadata."""
    attrs = matrix.schema["features"].metadata.get("ml_attr", {}).get("attrs", {})
    widest = max([len(a.get("vals", [])) for a in attrs.get("nominal", [])] or [0])
    return max(32, widest + 1)


# ---------------------------------------------------------------- exact baselines


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every held-out stay scored with the training positive rate; metrics per split."""
    cohort = eligible_with_split(spark, data_dir)
    prior = cohort.filter(F.col("split") == "train").agg(F.avg("label").alias("score"))
    held = with_scalars(cohort.filter(F.col("split") != "train").select("encounter_id", "split", "label"), prior)
    counts = Mx.confusion(held, ["split", "score"], F.lit(0.5))
    summary = Mx.curve_summary(Mx.score_curve(held, ["split"]), ["split"])
    return counts.join(summary, "split").select(
        "split", "score", "tn", "fp", "fn", "tp", "precision", "recall", "f1", "accuracy",
        F.coalesce("average_precision", F.lit(0.0)).alias("pr_auc"), "roc_auc",
    )


MAJORITY_BASELINE_SQL = with_ctes(stays_sql(), ELIGIBLE_SQL, SPLIT_SQL) + """,
p AS (SELECT avg(label) AS score FROM labelled WHERE split = 'train'),
c AS (
  SELECT split, any_value(p.score) AS score,
    count(*) FILTER (WHERE p.score < 0.5 AND label = 0) AS tn, count(*) FILTER (WHERE p.score >= 0.5 AND label = 0) AS fp,
    count(*) FILTER (WHERE p.score < 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE p.score >= 0.5 AND label = 1) AS tp,
    sum(label) AS P, count(*) - sum(label) AS N
  FROM labelled CROSS JOIN p WHERE split <> 'train' GROUP BY split
)
SELECT split, score, tn, fp, fn, tp,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
  (tp + tn) / (tp + tn + fp + fn) AS accuracy,
  P / (P + N) AS pr_auc,
  CASE WHEN P > 0 AND N > 0 THEN 0.5 END AS roc_auc
FROM c"""


def gaussian_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes over the eight counts; P(readmitted | counts) per held-out stay.

    Class priors, means and population variances are one aggregate over training rows;
    every variance is widened by 1e-9 x the largest count variance over all training rows.
    """
    cohort = eligible_with_split(spark, data_dir)
    train = cohort.filter(F.col("split") == "train")
    overall = train.agg(*[F.var_pop(c).alias(c) for c in COUNT_COLUMNS]).first()
    eps = 1e-9 * max(float(overall[c] or 0.0) for c in COUNT_COLUMNS)
    per_class = {
        r["label"]: r
        for r in train.groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("__n"),
            *[F.avg(c).alias(f"m_{c}") for c in COUNT_COLUMNS],
            *[F.var_pop(c).alias(f"v_{c}") for c in COUNT_COLUMNS],
        )
        .collect()
    }
    n = sum(r["__n"] for r in per_class.values())

    def log_joint(label: int):
        r = per_class[label]
        total = F.lit(math.log(r["__n"] / n))
        for c in COUNT_COLUMNS:
            var = float(r[f"v_{c}"]) + eps
            total = total - 0.5 * math.log(2 * math.pi * var) - (F.col(c) - float(r[f"m_{c}"])) ** 2 / (2 * var)
        return total

    held = cohort.filter(F.col("split") != "train")
    if 0 not in per_class or 1 not in per_class:
        only = 1.0 if 1 in per_class else 0.0
        return held.select("encounter_id", F.lit(only).alias("score"))
    score = 1.0 / (1.0 + F.exp(log_joint(0) - log_joint(1)))
    return held.select("encounter_id", score.alias("score"))


def _nb_sql() -> str:
    terms0 = " + ".join(
        f"(-0.5 * ln(2 * pi() * (v0_{c} + eps)) - power({c} - m0_{c}, 2) / (2 * (v0_{c} + eps)))" for c in COUNT_COLUMNS
    )
    terms1 = terms0.replace("v0_", "v1_").replace("m0_", "m1_")
    stats = ", ".join(
        f"avg({c}) FILTER (WHERE label = {k}) AS m{k}_{c}, var_pop({c}) FILTER (WHERE label = {k}) AS v{k}_{c}"
        for k in (0, 1)
        for c in COUNT_COLUMNS
    )
    return with_ctes(stays_sql(), ELIGIBLE_SQL, SPLIT_SQL) + f""",
tr AS (SELECT * FROM labelled WHERE split = 'train'),
st AS (
  SELECT {stats}, count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1,
    1e-9 * greatest({", ".join(f"var_pop({c})" for c in COUNT_COLUMNS)}) AS eps
  FROM tr
)
SELECT encounter_id, 1.0 / (1.0 + exp((ln(n0 / (n0 + n1)) + {terms0}) - (ln(n1 / (n0 + n1)) + {terms1}))) AS score
FROM labelled CROSS JOIN st WHERE split <> 'train'"""


GAUSSIAN_NAIVE_BAYES_SQL = _nb_sql()


# ---------------------------------------------------------------- MLlib learners


def logistic_regression(spark: SparkSession, data_dir: str, penalty: str = "l2", c: float = 1.0) -> DataFrame:
    """Class-balanced logistic regression (L2 or L1) on one-hot and scaled features."""
    matrix, _ = learner_matrix(spark, data_dir, encoding="onehot", scale=True)
    train, held = _split(matrix)
    train = balanced_weights(train)
    n = train.count()
    lr = LogisticRegression(
        weightCol="weight",
        regParam=1.0 / (c * n),
        elasticNetParam=1.0 if penalty == "l1" else 0.0,
        standardization=False,
        maxIter=100,
    )
    return positive_probability(lr.fit(train), held)


def decision_tree(spark: SparkSession, data_dir: str, impurity: str = "gini", depth: int = 6, min_leaf: int = 50) -> DataFrame:
    """A depth- and leaf-limited decision tree."""
    matrix, names = learner_matrix(spark, data_dir)
    train, held = _split(matrix)
    dt = DecisionTreeClassifier(impurity=impurity, maxDepth=depth, minInstancesPerNode=min_leaf, maxBins=_max_bins(matrix, names), seed=SEED)
    return positive_probability(dt.fit(train), held)


def random_forest(spark: SparkSession, data_dir: str, trees: int = 100, depth: int = 8, bootstrap: bool = True) -> DataFrame:
    """Class-weighted random forest; ``bootstrap=False`` gives the no-resampling variant."""
    matrix, names = learner_matrix(spark, data_dir)
    train, held = _split(matrix)
    rf = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, weightCol="weight", bootstrap=bootstrap,
        featureSubsetStrategy="sqrt", maxBins=_max_bins(matrix, names), seed=SEED,
    )
    return positive_probability(rf.fit(balanced_weights(train)), held)


def _downsampled(train: DataFrame, ratio: float, seed: int) -> DataFrame:
    keep = downsample_negatives(train.select("encounter_id", "label"), "encounter_id", ratio, seed)
    return train.join(shuffled(keep.select("encounter_id")), "encounter_id", "left_semi")


def boost_matrix(matrix: DataFrame, names: list[str], *, ratio: float = 7.5, seed: int = SEED, **schedule) -> BoostedTrees:
    """Boosted trees on the matrix's training rows, with ``ratio`` negatives per positive.

    Its validation rows choose the round. ``schedule`` goes to :func:`fit_boosted`.
    """
    train = cut_lineage(_downsampled(matrix.filter(F.col("split") == "train"), ratio, seed))
    validation = matrix.filter(F.col("split") == "validation")
    return fit_boosted(train, validation, bins=_max_bins(matrix, names), seed=seed, **schedule)


def boosted_trees(spark: SparkSession, data_dir: str, **schedule) -> DataFrame:
    """Scores of log-loss gradient-boosted trees of depth 6 at rate 0.02, up to 1,500 rounds.

    Training stops after 140 rounds without gain in validation average precision, and the
    best round scores the held-out stays.
    """
    matrix, names = learner_matrix(spark, data_dir)
    return boost_matrix(matrix, names, **schedule).score(_split(matrix)[1], "encounter_id", "split", "label")


def mlp(spark: SparkSession, data_dir: str, hidden: tuple[int, ...] = (64, 32), ratio: float = 2.0) -> DataFrame:
    """Feed-forward network on one-hot and scaled features, trained on rebalanced rows."""
    matrix, names = learner_matrix(spark, data_dir, encoding="onehot", scale=True)
    train, held = _split(matrix)
    width = len(train.select("features").first()["features"])
    net = MultilayerPerceptronClassifier(layers=[width, *hidden, 2], maxIter=100, seed=SEED)
    return positive_probability(net.fit(_downsampled(train, ratio, SEED)), held)


def knn_score(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Inverse-distance vote of the ``k`` nearest training stays, on one-hot and scaled features.

    score = sum(y / d) / sum(1 / d) over the k nearest training rows; when some of them lie
    at distance 0 only those vote, with equal weight. Identical feature vectors are
    searched once on both sides (:mod:`staysight.operators.neighbours` is exact, with
    ties broken by the smaller stay id); a vector cut at the k-th place counts its
    positive rows in proportion to the rows taken.
    """
    matrix, _ = learner_matrix(spark, data_dir, encoding="onehot", scale=True)
    rows = matrix.select("encounter_id", "split", "label", vector_to_array("features").alias("vec"))
    train, held = _split(rows)
    reference = distinct_vectors(train, "encounter_id", "vec", "label")
    queries = cut_lineage(distinct_vectors(held, "encounter_id", "vec").select(F.col("vid").alias("qid"), "vec"))
    votes = inverse_distance_vote(nearest(queries, reference, k, carry=("npos",)))
    by_vector = queries.join(shuffled(votes), "qid").select("vec", "score")
    return held.join(shuffled(by_vector), "vec").select(*SCORE_COLUMNS)


def top_feature_importance(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The most important features of a fitted random forest, by mean impurity decrease."""
    matrix, names = learner_matrix(spark, data_dir)
    train, _ = _split(matrix)
    rf = RandomForestClassifier(numTrees=50, maxDepth=8, weightCol="weight", maxBins=_max_bins(matrix, names), seed=SEED)
    model = rf.fit(balanced_weights(train))
    imp = model.featureImportances.toArray().tolist()
    rows = sorted(zip(names, imp), key=lambda t: (-t[1], t[0]))[:top]
    return spark.createDataFrame([(i + 1, n, float(v)) for i, (n, v) in enumerate(rows)], "rank int, feature string, importance double")


def _boosted_stumps(spark: SparkSession, data_dir: str, rounds: int, rate: float, undersample: bool) -> DataFrame:
    """Scores of boosted stumps on every column of a stay but its ids and outcome."""
    cohort = stored(eligible_with_split(spark, data_dir))
    inputs = [f for f in cohort.schema.fields if f.name not in ("encounter_id", "patient_nbr", "readmitted", "label", "split")]
    texts, numbers = ([f.name for f in inputs if (f.dataType.simpleString() == "string") == text] for text in (True, False))
    train = cohort.filter(F.col("split") == "train")
    steps = fit_steps(train, texts, numbers)
    rows = stored(with_codes(cohort, steps, "encounter_id", "split", "label"))
    table = boost_stumps(rows.filter(F.col("split") == "train"), len(inputs), rounds=rounds, rate=rate, undersample=undersample)
    return score_stumps(rows.filter(F.col("split") != "train"), table, "encounter_id", "split", "label")


def adaboost(spark: SparkSession, data_dir: str, rounds: int = 180, rate: float = 0.04) -> DataFrame:
    """Adaptive boosting of decision stumps, both classes weighing the same at the start."""
    return _boosted_stumps(spark, data_dir, rounds, rate, undersample=False)


def undersampled_boosting(spark: SparkSession, data_dir: str, rounds: int = 260, rate: float = 0.04) -> DataFrame:
    """Adaptive boosting of stumps that see a fresh balanced draw of training stays in every round."""
    return _boosted_stumps(spark, data_dir, rounds, rate, undersample=True)


def underbagging(spark: SparkSession, data_dir: str, bags: int = 5, learner: str = "forest") -> DataFrame:
    """One learner per balanced negative subsample and seed, scores averaged
    (balanced random forest with ``forest``, an easy ensemble with ``boost``)."""
    matrix, names = learner_matrix(spark, data_dir)
    train, held = _split(matrix)
    parts = []
    for b in range(bags):
        sample = _downsampled(train, 1.0, SEED + b)
        if learner == "forest":
            est = RandomForestClassifier(numTrees=30, maxDepth=8, maxBins=_max_bins(matrix, names), seed=SEED + b)
        else:
            est = GBTClassifier(maxIter=30, maxDepth=3, maxBins=_max_bins(matrix, names), seed=SEED + b)
        parts.append(positive_probability(est.fit(sample), held).withColumn("bag", F.lit(b)))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("encounter_id", "split", "label").agg(F.avg("score").alias("score"))


def sigmoid_calibration(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Three-fold sigmoid (Platt) calibration of a random forest, averaging the calibrated models.

    Fold k's forest is fitted on the other folds and its sigmoid on fold k's held-back
    scores; each held-out stay's score is the mean of the ``folds`` calibrated scores.
    """
    matrix, names = learner_matrix(spark, data_dir)
    train, held = _split(matrix)
    fold = F.pmod(seeded_hash("encounter_id", SEED), F.lit(folds))
    train = cut_lineage(train.withColumn("__fold", fold))
    parts = []
    for k in range(folds):
        base = RandomForestClassifier(numTrees=40, maxDepth=8, maxBins=_max_bins(matrix, names), seed=SEED + k).fit(
            train.filter(F.col("__fold") != k)
        )
        back = positive_probability(base, train.filter(F.col("__fold") == k))
        platt_in = back.select(F.array("score").alias("__s"), "label")
        platt = LogisticRegression(featuresCol="__v", maxIter=50).fit(platt_in.select(array_to_vector("__s").alias("__v"), "label"))
        raw = positive_probability(base, held).select("encounter_id", "split", "label", array_to_vector(F.array("score")).alias("__v"))
        parts.append(platt.transform(raw).select("encounter_id", "split", "label", vector_to_array("probability")[1].alias("score")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("encounter_id", "split", "label").agg(F.avg("score").alias("score"))
