"""Per-patient history over earlier stays, safe for patients with a huge share of rows.

For each stay, *earlier rows* are the same patient's rows with a smaller ``encounter_id``
(ids grow with time). The history columns are running counts and sums over earlier rows
and the previous row's values.

A window partitioned by patient alone would send the busiest patient (possibly a third
of all rows) through one task. Instead the id range is cut into chunks, and:

1. a window over ``(patient, chunk)`` gives the counts, sums and previous row *within*
   the chunk;
2. per-``(patient, chunk)`` totals and last rows (a partial aggregate) are turned into
   offsets by a window over the chunk table, which holds at most one row per chunk for
   any patient;
3. the offsets are joined back on ``(patient, chunk)``; the stay rows are already
   partitioned on those keys, so only the small chunk table moves.

Chunks only affect balance; the result equals the plain per-patient window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_CHUNK = 50_000
_CHUNK = "__chunk"


def chunk_width(df: DataFrame, order_col: str, rows_per_chunk: int) -> int:
    """Id-range width so that a chunk spans about ``rows_per_chunk`` rows overall.

    Reads only the order column (min, max, count: one partial aggregate).
    """
    lo, hi, n = df.agg(F.min(order_col), F.max(order_col), F.count(F.lit(1))).first()
    if n == 0 or lo is None:
        return 1
    chunks = max(1, math.ceil(n / rows_per_chunk))
    return max(1, math.ceil((hi - lo + 1) / chunks))


def patient_history(
    rows: DataFrame,
    *,
    entity: str = "patient_nbr",
    order: str = "encounter_id",
    sums: dict[str, Column] | None = None,
    previous: dict[str, Column] | None = None,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    width: int | None = None,
) -> DataFrame:
    """Add history columns to ``rows`` (one row per ``order`` value).

    * ``prior_count``: number of earlier rows;
    * ``prior_sum_<name>`` for each ``sums`` entry: sum of that expression over earlier rows;
    * ``prev_<name>`` for each ``previous`` entry: the value on the previous row (null when
      there is none).
    """
    sums = sums or {}
    previous = previous or {}
    step = width if width is not None else chunk_width(rows, order, rows_per_chunk)
    data = rows.select(
        "*",
        *[expr.alias(f"__v_{k}") for k, expr in sums.items()],
        *[expr.alias(f"__p_{k}") for k, expr in previous.items()],
        F.floor(F.col(order) / F.lit(step)).cast("long").alias(_CHUNK),
    )
    keys = [entity, _CHUNK]
    w = Window.partitionBy(*keys).orderBy(order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    local = data.select(
        "*",
        (F.row_number().over(w) - 1).alias("__lc"),
        *[F.coalesce(F.sum(f"__v_{k}").over(before), F.lit(0)).alias(f"__ls_{k}") for k in sums],
        *[F.lag(f"__p_{k}").over(w).alias(f"__lp_{k}") for k in previous],
    )

    last_fields = [F.col(f"__p_{k}").alias(k) for k in previous] or [F.lit(None).alias("__none")]
    totals = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__tc"),
        *[F.sum(f"__v_{k}").alias(f"__ts_{k}") for k in sums],
        F.max_by(F.struct(*last_fields), F.col(order)).alias("__last"),
    )
    cw = Window.partitionBy(entity).orderBy(_CHUNK)
    cbefore = cw.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        F.coalesce(F.sum("__tc").over(cbefore), F.lit(0)).alias("__oc"),
        *[F.coalesce(F.sum(f"__ts_{k}").over(cbefore), F.lit(0)).alias(f"__os_{k}") for k in sums],
        F.lag("__last").over(cw).alias("__plast"),
    )
    joined = local.join(offsets, keys, "left")
    first_in_chunk = F.col("__lc") == 0
    out = joined.select(
        *rows.columns,
        (F.col("__oc") + F.col("__lc")).alias("prior_count"),
        *[(F.col(f"__os_{k}") + F.col(f"__ls_{k}")).alias(f"prior_sum_{k}") for k in sums],
        *[
            F.when(first_in_chunk, F.col(f"__plast.{k}")).otherwise(F.col(f"__lp_{k}")).alias(f"prev_{k}")
            for k in previous
        ],
    )
    return out
