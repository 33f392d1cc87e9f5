"""Encoders fitted on training rows and applied unchanged to any rows.

Fitted state is always a small table (keep-lists, medians, vocabularies, per-value
rates) computed by one aggregate over the training rows only, so held-out rows can never
change it. Applying state to many columns uses literal lookups compiled into the
projection when the state is small (checked row count), else equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysight.operators.profile import long_format
from staysight.operators.sampling import seeded_hash
from staysight.operators.scalars import with_scalars

MISSING = "Missing"
OTHER = "Other"
# Largest fitted state (rows) compiled into expressions; larger state is joined.
MAX_LITERAL_STATE = 50_000


def filled(c: str) -> Column:
    """A text column with null read as ``Missing``."""
    return F.coalesce(F.col(c), F.lit(MISSING))


def collect_small(state: DataFrame, limit: int = MAX_LITERAL_STATE) -> list | None:
    """The rows of a fitted state table when it has at most ``limit`` rows, else None
    (only ``limit + 1`` rows are ever brought to the driver)."""
    rows = state.limit(limit + 1).collect()
    return None if len(rows) > limit else rows


# ---------------------------------------------------------------- rare categories


def fit_rare_categories(train: DataFrame, columns: list[str], min_count: int = 100) -> DataFrame:
    """Kept values per column: seen in at least ``min_count`` training rows, plus ``Missing``.

    Columns: column_name, value, training_rows (``Missing`` is listed even when unseen).
    """
    long = long_format(train.select(*[filled(c).alias(c) for c in columns]), columns)
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("training_rows"))
    kept = counts.filter((F.col("training_rows") >= min_count) | (F.col("value") == MISSING))
    spark = train.sparkSession
    missing = spark.createDataFrame([(c, MISSING, 0) for c in columns], "column_name string, value string, training_rows bigint")
    absent = missing.join(kept, ["column_name", "value"], "left_anti")
    return kept.unionByName(absent)


def apply_rare_categories(df: DataFrame, keep: DataFrame, columns: list[str]) -> DataFrame:
    """Kept values stay, every other value (unseen ones too) becomes ``Other``."""
    rows = collect_small(keep.select("column_name", "value"))
    out = df
    if rows is not None:
        by_col: dict[str, list[str]] = {c: [] for c in columns}
        for r in rows:
            by_col.setdefault(r["column_name"], []).append(r["value"])
        for c in columns:
            v = filled(c)
            out = out.withColumn(c, F.when(v.isin(by_col.get(c, [])), v).otherwise(F.lit(OTHER)))
        return out
    for c in columns:
        k = keep.filter(F.col("column_name") == c).select(F.col("value").alias(f"__k_{c}"))
        out = out.join(k, filled(c) == F.col(f"__k_{c}"), "left")
        out = out.withColumn(c, F.when(F.col(f"__k_{c}").isNotNull(), filled(c)).otherwise(F.lit(OTHER))).drop(f"__k_{c}")
    return out


# ---------------------------------------------------------------- numeric state


def fit_medians(train: DataFrame, columns: list[str]) -> DataFrame:
    """Exact interpolated median of each column over non-null training values."""
    long = long_format(train, columns, cast="double").filter(F.col("value").isNotNull())
    return long.groupBy("column_name").agg(F.percentile(F.col("value"), 0.5).alias("median"))


def apply_medians(df: DataFrame, medians: DataFrame, columns: list[str]) -> DataFrame:
    """Replace nulls by the fitted medians (columns become doubles)."""
    m = {r["column_name"]: r["median"] for r in medians.collect()}
    return df.select(
        *[
            F.coalesce(F.col(c).cast("double"), F.lit(m.get(c))).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def fit_scaler(train: DataFrame, columns: list[str]) -> DataFrame:
    """Training mean and population standard deviation (0 reported as 1.0) per column."""
    long = long_format(train, columns, cast="double")
    agg = long.groupBy("column_name").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
    return agg.withColumn("std", F.when(F.col("std") == 0, 1.0).otherwise(F.col("std")))


def apply_scaler(df: DataFrame, scaler: DataFrame, columns: list[str]) -> DataFrame:
    s = {r["column_name"]: (r["mean"], r["std"]) for r in scaler.collect()}
    return df.select(
        *[((F.col(c) - F.lit(s[c][0])) / F.lit(s[c][1])).alias(c) if c in s else F.col(c) for c in df.columns]
    )


# ---------------------------------------------------------------- vocabularies


def fit_vocabulary(train: DataFrame, columns: list[str]) -> DataFrame:
    """Sorted distinct training values per column (null as ``Missing``) with 0-based slots.

    The window ranks distinct values only, so its size is the vocabulary, not the rows.
    """
    long = long_format(train.select(*[filled(c).alias(c) for c in columns]), columns)
    distinct = long.select("column_name", "value").distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.withColumn("slot", (F.row_number().over(w) - 1).cast("int"))


def apply_ordinal(df: DataFrame, vocab: DataFrame, columns: list[str], suffix: str = "_code", unseen: int = -1) -> DataFrame:
    """Add ``<column><suffix>``: the value's slot in the vocabulary, ``unseen`` when absent."""
    rows = collect_small(vocab)
    out = df
    if rows is not None:
        maps: dict[str, list] = {c: [] for c in columns}
        for r in rows:
            maps.setdefault(r["column_name"], []).extend([F.lit(r["value"]), F.lit(r["slot"])])
        for c in columns:
            lookup = F.create_map(*maps[c]) if maps[c] else F.create_map().cast("map<string,int>")
            out = out.withColumn(f"{c}{suffix}", F.coalesce(lookup[filled(c)], F.lit(unseen)).cast("int"))
        return out
    for c in columns:
        v = vocab.filter(F.col("column_name") == c).select(F.col("value").alias(f"__v_{c}"), F.col("slot").alias(f"__s_{c}"))
        out = out.join(v, filled(c) == F.col(f"__v_{c}"), "left")
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"__s_{c}"), F.lit(unseen)).cast("int")).drop(f"__v_{c}", f"__s_{c}")
    return out


# ---------------------------------------------------------------- target encoding


def fit_target_encoding(train: DataFrame, column: str, *, folds: int = 5, seed: int = 37) -> DataFrame:
    """Per value and fold: training rows and positives (null value read as ``Missing``).

    Columns: value, fold, c, k. Fold of a row is a seeded hash of its stay id.
    """
    fold = F.pmod(seeded_hash("encounter_id", seed), F.lit(folds)).cast("int")
    return train.groupBy(filled(column).alias("value"), fold.alias("fold")).agg(
        F.count(F.lit(1)).alias("c"), F.sum("label").alias("k")
    )


def apply_target_encoding(
    df: DataFrame,
    stats: DataFrame,
    column: str,
    out: str,
    *,
    smoothing: float = 20.0,
    folds: int = 5,
    seed: int = 37,
    out_of_fold: bool = False,
) -> DataFrame:
    """Add ``out`` = (k + smoothing x prior) / (c + smoothing), unseen values taking prior.

    With ``out_of_fold`` (training rows), each row uses the counts and prior of the other
    folds only, so its own label never enters its encoding.
    """
    per_value = stats.groupBy("value").agg(F.sum("c").alias("__C"), F.sum("k").alias("__K"))
    totals = stats.agg(F.sum("c").alias("__N"), F.sum("k").alias("__P"))
    v = filled(column)
    if not out_of_fold:
        joined = with_scalars(df.join(per_value, v == F.col("value"), "left"), totals)
        prior = F.col("__P") / F.col("__N")
        enc = (F.coalesce(F.col("__K"), F.lit(0)) + smoothing * prior) / (F.coalesce(F.col("__C"), F.lit(0)) + smoothing)
        return joined.withColumn(out, enc).drop("value", "__C", "__K", "__N", "__P")
    fold_tot = stats.groupBy("fold").agg(F.sum("c").alias("__nf"), F.sum("k").alias("__pf"))
    fold = F.pmod(seeded_hash("encounter_id", seed), F.lit(folds)).cast("int")
    own = stats.select(F.col("value").alias("__v"), F.col("fold").alias("__f"), F.col("c").alias("__cf"), F.col("k").alias("__kf"))
    j = with_scalars(
        df.withColumn("__fold", fold)
        .join(per_value, v == F.col("value"), "left")
        .join(own, (v == F.col("__v")) & (F.col("__fold") == F.col("__f")), "left")
        .join(F.broadcast(fold_tot), F.col("__fold") == F.col("fold"), "left"),
        totals,
    )
    prior = (F.col("__P") - F.coalesce(F.col("__pf"), F.lit(0))) / (F.col("__N") - F.coalesce(F.col("__nf"), F.lit(0)))
    c = F.coalesce(F.col("__C"), F.lit(0)) - F.coalesce(F.col("__cf"), F.lit(0))
    k = F.coalesce(F.col("__K"), F.lit(0)) - F.coalesce(F.col("__kf"), F.lit(0))
    enc = (k + smoothing * prior) / (c + smoothing)
    return j.withColumn(out, enc).drop(
        "value", "__v", "__f", "__cf", "__kf", "fold", "__nf", "__pf", "__C", "__K", "__N", "__P", "__fold"
    )
