"""Attach the values of a one-row aggregate to every row of a frame.

Each value becomes a scalar subquery (``DataFrame.scalar()``); Catalyst merges the
subqueries over one aggregate into a single job and inlines the result, so the rows are
never joined or shuffled and no Cartesian product is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_scalars(df: DataFrame, stats: DataFrame, names: list[str] | None = None) -> DataFrame:
    """``df`` plus the columns ``names`` (default: all) of ``stats``, a frame with exactly
    one row such as a global aggregate."""
    cols = names if names is not None else stats.columns
    return df.select("*", *[stats.select(c).scalar().alias(c) for c in cols])
