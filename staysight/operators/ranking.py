"""Exact running totals and positions within very large groups.

A window partitioned only by ``(model, split)`` or by a class label sends a whole group
through one task. These helpers keep the result exact while spreading the work once a
group is too large for one task:

0. One aggregate measures the largest group. When no group has more than
   ``single_task_rows`` rows, a plain window per group is used (one shuffle and one sort
   per group, each group bounded by the measured size).
1. Otherwise, approximate quantiles of the leading order column give ``buckets - 1``
   ordered boundaries per group (or one global set). Equal keys always share a bucket,
   and the bucket number is monotone in the key, so buckets are contiguous ranges of
   the order.
2. A window over ``(group, bucket)`` gives running totals inside each bucket.
3. Per-``(group, bucket)`` totals (a small table) are turned into offsets by a window
   over at most ``buckets`` rows per group, then joined back on ``(group, bucket)``;
   the large side is already partitioned on those keys, so only the small side moves.

The boundaries affect balance only, never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from staysight.operators.scalars import with_scalars

DEFAULT_BUCKETS = 64
# Largest group (rows) whose running totals are computed by one window task.
SINGLE_TASK_ROWS = 1_000_000
# Up to this many groups, a table of one row per group is broadcast.
FEW_GROUPS = 10_000
_GROUP = "__grp"
_BUCKET = "__bucket"
_BOUNDS = "__bounds"


def _order_expr(name: str, descending: bool) -> Column:
    return F.col(name).desc() if descending else F.col(name).asc()


def add_bucket(
    df: DataFrame,
    group_cols: list[str],
    lead: str,
    *,
    descending: bool = False,
    buckets: int = DEFAULT_BUCKETS,
    bounds_by: list[str] | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Add ``__bucket``: a balanced, order-preserving range bucket of ``lead``.

    ``bounds_by`` names the columns whose groups get their own boundaries (default
    ``group_cols``; ``[]`` means one global set, used when groups are tiny and many).
    The boundary table has one row per group. With ``few_groups`` it is broadcast: a shuffled
    join would deal each group, however large, to one task.
    """
    keys = group_cols if bounds_by is None else bounds_by
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*keys).agg(
        F.percentile_approx(F.col(lead).cast("double"), probs, 1000).alias(_BOUNDS)
    )
    joined = df.join(F.broadcast(bounds) if few_groups else bounds, keys, "left") if keys else with_scalars(df, bounds)
    value = F.col(lead).cast("double")
    if descending:
        count_expr = F.size(F.filter(F.col(_BOUNDS), lambda b: b > value))
    else:
        count_expr = F.size(F.filter(F.col(_BOUNDS), lambda b: b < value))
    bucket = F.coalesce(F.when(F.col(_BOUNDS).isNotNull(), count_expr), F.lit(0))
    return joined.withColumn(_BUCKET, bucket).drop(_BOUNDS)


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    value_cols: dict[str, str],
    *,
    descending: bool = False,
    include_current: bool = True,
    buckets: int = DEFAULT_BUCKETS,
    bounds_by: list[str] | None = None,
    single_task_rows: int = SINGLE_TASK_ROWS,
) -> DataFrame:
    """Add running sums within each group, in ``order_cols`` order.

    ``value_cols`` maps an output name to the column it sums. With ``include_current``
    the row itself counts, else only rows strictly before it. ``order_cols`` must order
    rows totally within a group; the first one drives the buckets and takes the
    direction given by ``descending`` (later ones are ascending tie-breaks). Groups
    measured at no more than ``single_task_rows`` rows take one window each; larger
    groups are spread over range buckets.
    """
    order = [_order_expr(order_cols[0], descending)] + [F.col(c).asc() for c in order_cols[1:]]
    upper = Window.currentRow if include_current else -1
    largest, groups = df.groupBy(*group_cols).count().agg(F.coalesce(F.max("count"), F.lit(0)), F.count(F.lit(1))).first()
    if largest <= single_task_rows:
        whole = Window.partitionBy(*group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
        out = df
        for name, src in value_cols.items():
            out = out.withColumn(name, F.coalesce(F.sum(src).over(whole), F.lit(0)))
        return out
    buckets = max(buckets, -(-largest // SINGLE_TASK_ROWS))  # a bucket stays within one task's rows
    grouped = list(group_cols)
    data = df
    if not grouped:
        data = data.withColumn(_GROUP, F.lit(0))
        grouped = [_GROUP]
    data = add_bucket(
        data,
        grouped,
        order_cols[0],
        descending=descending,
        buckets=buckets,
        bounds_by=bounds_by if bounds_by is not None or group_cols else [],
        few_groups=groups <= FEW_GROUPS,
    )
    local = Window.partitionBy(*grouped, _BUCKET).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, upper
    )
    for out, src in value_cols.items():
        data = data.withColumn(f"__local_{out}", F.coalesce(F.sum(src).over(local), F.lit(0)))

    totals = data.groupBy(*grouped, _BUCKET).agg(
        *[F.sum(src).alias(f"__bt_{out}") for out, src in value_cols.items()]
    )
    before = Window.partitionBy(*grouped).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *grouped,
        _BUCKET,
        *[F.coalesce(F.sum(f"__bt_{out}").over(before), F.lit(0)).alias(f"__off_{out}") for out in value_cols],
    )
    result = data.join(offsets, [*grouped, _BUCKET], "left")
    for out in value_cols:
        result = result.withColumn(out, F.col(f"__off_{out}") + F.col(f"__local_{out}"))
    drop = [_BUCKET] + [f"__local_{o}" for o in value_cols] + [f"__off_{o}" for o in value_cols]
    if not group_cols:
        drop.append(_GROUP)
    return result.drop(*drop)


def row_positions(
    df: DataFrame,
    group_cols: list[str],
    score_col: str,
    tie_col: str,
    *,
    descending: bool = False,
    buckets: int = DEFAULT_BUCKETS,
    out: str = "position",
    single_task_rows: int = SINGLE_TASK_ROWS,
) -> DataFrame:
    """Add the 1-based position of each row in ``(score, tie)`` order within its group.

    Two levels keep heavy ties (one score shared by a third of a group) spread out:
    rows before the row's score come from running totals over distinct scores; the place
    inside its tie comes from running counts over ``tie_col`` ranges of that tie.
    """
    distinct = df.groupBy(*group_cols, score_col).agg(F.count(F.lit(1)).alias("__n"))
    before = running_totals(
        distinct,
        group_cols,
        [score_col],
        {"__before": "__n"},
        descending=descending,
        include_current=False,
        buckets=buckets,
        single_task_rows=single_task_rows,
    ).drop("__n")
    within = running_totals(
        df.withColumn("__one", F.lit(1)),
        [*group_cols, score_col],
        [tie_col],
        {"__within": "__one"},
        buckets=buckets,
        bounds_by=[],
        single_task_rows=single_task_rows,
    ).drop("__one")
    joined = within.join(before, [*group_cols, score_col], "left")
    return joined.withColumn(out, (F.col("__before") + F.col("__within")).cast("long")).drop(
        "__before", "__within"
    )
