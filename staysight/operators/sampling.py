"""Seeded, partitioning-independent splits and samplers with exact sizes.

All randomness is a seeded 64-bit hash of a row or entity key, so a rerun with the same
seed gives the same rows regardless of how the input is partitioned. Exact quotas come
from ranking rows by that hash inside each stratum with the distributed running count of
:mod:`staysight.operators.ranking` (no stratum goes through one task).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.operators.ranking import running_totals


def seeded_hash(key: Column | str, seed: int) -> Column:
    """A seeded 64-bit hash of ``key``; the random order used by every sampler."""
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(seed), k)


def hash_rank(df: DataFrame, group_cols: list[str], key_col: str, seed: int, out: str = "__rank") -> DataFrame:
    """Add ``out``: the 1-based rank of each row by seeded hash (then key) within its group."""
    hashed = df.withColumn("__h", seeded_hash(key_col, seed)).withColumn("__one", F.lit(1))
    ranked = running_totals(hashed, group_cols, ["__h", key_col], {out: "__one"})
    return ranked.drop("__h", "__one")


def largest_remainder(total: int, weights: dict) -> dict:
    """Split ``total`` over keys in proportion to ``weights``, rounding by largest remainder.

    Ties in the remainder go to the key that sorts first.
    """
    whole = sum(weights.values())
    if whole == 0:
        return {k: 0 for k in weights}
    exact = {k: total * w / whole for k, w in weights.items()}
    shares = {k: math.floor(v) for k, v in exact.items()}
    left = total - sum(shares.values())
    order = sorted(weights, key=lambda k: (-(exact[k] - shares[k]), k))
    for k in order[:left]:
        shares[k] += 1
    return shares


def three_way_sizes(n: int, test_fraction: float = 0.15, validation_fraction: float = 0.15) -> tuple[int, int, int]:
    """(train, validation, test) sizes: test = ceil(f_t n), validation = ceil(rest x f_v / (1 - f_t))."""
    test = math.ceil(test_fraction * n)
    ratio = validation_fraction / (1.0 - test_fraction)
    validation = math.ceil((n - test) * ratio)
    return n - test - validation, validation, test


def stratified_assign(
    units: DataFrame,
    key_col: str,
    stratum_col: str,
    seed: int,
    *,
    test_fraction: float = 0.15,
    validation_fraction: float = 0.15,
) -> DataFrame:
    """Assign each unit (row or entity) to train / validation / test with exact quotas.

    Quotas follow :func:`three_way_sizes` over all units; each stratum gets a share of
    each quota in proportion to its size, by largest remainder. Within a stratum, units
    ordered by seeded hash take test first, then validation, then train. The per-stratum
    counts are a tiny aggregate brought to the driver to compute the quotas.
    """
    counts = {r[0]: r[1] for r in units.groupBy(stratum_col).count().collect()}
    n = sum(counts.values())
    _, n_val, n_test = three_way_sizes(n, test_fraction, validation_fraction)
    test_share = largest_remainder(n_test, counts)
    val_share = largest_remainder(n_val, counts)
    spark: SparkSession = units.sparkSession
    quota = spark.createDataFrame(
        [(k, int(test_share[k]), int(val_share[k])) for k in counts],
        f"{stratum_col} {units.schema[stratum_col].dataType.simpleString()}, __qt long, __qv long",
    )
    ranked = hash_rank(units, [stratum_col], key_col, seed)
    joined = ranked.join(F.broadcast(quota), stratum_col, "left")
    split = (
        F.when(F.col("__rank") <= F.col("__qt"), "test")
        .when(F.col("__rank") <= F.col("__qt") + F.col("__qv"), "validation")
        .otherwise("train")
    )
    return joined.withColumn("split", split).drop("__rank", "__qt", "__qv")


def holdout_assign(units: DataFrame, key_col: str, seed: int, fraction: float = 0.25) -> DataFrame:
    """Unstratified holdout: exactly ceil(fraction x n) units are ``test``, the rest ``train``."""
    n = units.count()
    n_test = math.ceil(fraction * n)
    ranked = hash_rank(units, [], key_col, seed)
    split = F.when(F.col("__rank") <= F.lit(n_test), "test").otherwise("train")
    return ranked.withColumn("split", split).drop("__rank")


def downsample_negatives(rows: DataFrame, key_col: str, ratio: float, seed: int, label_col: str = "label") -> DataFrame:
    """All positives plus min(negatives, round-half-even(ratio x positives)) negatives.

    The negatives kept are the first ones by seeded hash. Class counts come from one small
    aggregate; the selection itself is a distributed rank.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    pos, neg = counts.get(1, 0), counts.get(0, 0)
    keep = min(neg, round(ratio * pos))
    negatives = hash_rank(rows.filter(F.col(label_col) == 0), [], key_col, seed)
    kept = negatives.filter(F.col("__rank") <= F.lit(keep)).drop("__rank")
    return rows.filter(F.col(label_col) == 1).unionByName(kept)


def oversample_positives(rows: DataFrame, key_col: str, target_ratio: float, seed: int, label_col: str = "label") -> DataFrame:
    """Every row once, plus extra positive copies drawn with replacement until positives
    reach floor(target_ratio x negatives). Adds ``copies`` (how often each row appears).

    The t - p draws are a distributed ``range``; draw j picks the positive whose hash rank
    is (hash(seed, j) mod p) + 1, and draws are counted per positive before joining back.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    pos, neg = counts.get(1, 0), counts.get(0, 0)
    target = math.floor(target_ratio * neg)
    base = rows.withColumn("copies", F.lit(1).cast("long"))
    if pos == 0 or pos >= target:
        return base
    spark = rows.sparkSession
    draws = spark.range(target - pos).select(
        (F.pmod(seeded_hash(F.col("id"), seed + 1), F.lit(pos)) + 1).alias("__rank")
    )
    extra = draws.groupBy("__rank").agg(F.count(F.lit(1)).alias("__extra"))
    positives = hash_rank(base.filter(F.col(label_col) == 1), [], key_col, seed)
    topped = positives.join(extra, "__rank", "left").withColumn(
        "copies", F.col("copies") + F.coalesce(F.col("__extra"), F.lit(0))
    ).drop("__rank", "__extra")
    return base.filter(F.col(label_col) != 1).unionByName(topped)
