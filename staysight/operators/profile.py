"""Table profiling building blocks.

Per-column profiles are computed for all columns in one job: the table is unpivoted to
``(column_name, value)`` pairs inside the scan stage and aggregated with map-side
combining, instead of running one job per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def long_format(df: DataFrame, columns: list[str], keep: list[str] | None = None, cast: str | None = "string") -> DataFrame:
    """Unpivot ``columns`` to ``(column_name, value)`` rows, keeping the ``keep`` columns."""
    keep = keep or []
    pairs = [
        F.struct(F.lit(c).alias("column_name"), (F.col(c).cast(cast) if cast else F.col(c)).alias("value"))
        for c in columns
    ]
    return df.select(*keep, F.explode(F.array(*pairs)).alias("__kv")).select(*keep, "__kv.column_name", "__kv.value")


def bias_corrected_skew(n: Column, g1: Column) -> Column:
    """Sample skewness from the population moment ratio g1 (null below three values)."""
    return F.when(n > 2, g1 * F.sqrt(n * (n - 1)) / (n - 2))


def bias_corrected_kurtosis(n: Column, g2: Column) -> Column:
    """Sample excess kurtosis from the population excess kurtosis g2 (null below four values)."""
    return F.when(n > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


def nan_to_null(c: Column) -> Column:
    """NaN (an undefined moment) as null."""
    return F.when(~F.isnan(c), c)


def moments(long: DataFrame, group_cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, max and the population moment ratios per group.

    Moments come from Spark's single-pass central-moment aggregates; a constant column
    has no defined skew or kurtosis and yields null.
    """
    v = F.col("value").cast("double")
    agg = long.groupBy(*group_cols).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.skewness(v).alias("__g1"),
        F.kurtosis(v).alias("__g2"),
    )
    n = F.col("count").cast("double")
    return agg.select(
        *group_cols,
        "count",
        "mean",
        "std",
        "min",
        "max",
        bias_corrected_skew(n, nan_to_null(F.col("__g1"))).alias("skew"),
        bias_corrected_kurtosis(n, nan_to_null(F.col("__g2"))).alias("kurtosis"),
    )
