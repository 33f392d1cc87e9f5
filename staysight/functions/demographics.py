"""Age decade text (``[70-80)``) as group, midpoint and ordinal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten decade texts and their lower bounds.
DECADES = {f"[{a}-{a + 10})": a for a in range(0, 100, 10)}


def decade_start(age: Column) -> Column:
    """Lower bound of the decade, null when the text is not one of the ten decades."""
    lookup = F.create_map(*[x for k, v in DECADES.items() for x in (F.lit(k), F.lit(v))])
    return lookup[age]


def age_group_paper(age: Column) -> Column:
    """``<=30`` for the first three decades, ``30-60`` for the next three, else ``>60``."""
    a = decade_start(age)
    return F.when(a < 30, F.lit("<=30")).when(a < 60, F.lit("30-60")).otherwise(F.lit(">60"))


def age_midpoint(age: Column) -> Column:
    """Decade midpoint 5 ... 95 as a double, null for other text."""
    return (decade_start(age) + 5).cast("double")


def age_ordinal(age: Column) -> Column:
    """Decade ordinal 1 ... 10, null for other text."""
    return (decade_start(age) / 10 + 1).cast("int")


def elderly(age: Column, threshold: int = 70) -> Column:
    """1 when the decade midpoint is at least ``threshold``, else 0."""
    return F.coalesce(age_midpoint(age) >= threshold, F.lit(False)).cast("int")
