"""Profiling jobs over the encounter export and the eligible cohort.

Each job profiles every column it covers in one pass: the rows are unpivoted inside the
scan stage and aggregated with map-side combining. Exact quantiles use Spark's
``percentile`` aggregate, which keeps a value -> count map per group, so columns with few
distinct values (the counts here) stay small at any row count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysight.operators import metrics as M
from staysight.operators.encoders import collect_small
from staysight.operators.profile import long_format, moments, nan_to_null
from staysight.operators.ranking import running_totals
from staysight.operators.scalars import with_scalars
from staysight.plans.common import ELIGIBLE_SQL, eligible, stays, stays_sql, with_ctes
from staysight.sources.encounters import (
    COUNT_COLUMNS,
    DRUG_COLUMNS,
    ENCOUNTER_FIELDS,
    STRING_COLUMNS,
    TEXT_COLUMNS,
    read_encounters,
)

MISSING = "Missing"


def _stays_ctes(*extra: str) -> str:
    return with_ctes(stays_sql(), *extra)


def _union_sql(template: str, columns: list[str]) -> str:
    return "\nUNION ALL ".join(template.format(c=c) for c in columns)


# ---------------------------------------------------------------- value profiles


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and percent of every value of every text column over all stays (null kept)."""
    s = stays(spark, data_dir)
    long = long_format(s, TEXT_COLUMNS)
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    total = s.agg(F.count(F.lit(1)).alias("__n"))
    return with_scalars(counts, total).select(
        "column_name", "value", "rows", (100.0 * F.col("rows") / F.col("__n")).alias("percent")
    )


VALUE_COUNTS_SQL = _stays_ctes() + """,
l AS (""" + _union_sql("SELECT '{c}' AS column_name, {c} AS value FROM stays", TEXT_COLUMNS) + """)
SELECT column_name, value, count(*) AS rows, 100.0 * count(*) / (SELECT count(*) FROM stays) AS percent
FROM l GROUP BY ALL"""


def category_rates(cohort: DataFrame, columns: list[str]) -> DataFrame:
    """Rows and mean label per (column, value), null read as ``Missing``."""
    long = long_format(cohort, columns, keep=["label"])
    return long.withColumn("value", F.coalesce(F.col("value"), F.lit(MISSING))).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("label").alias("positive_rate")
    )


def target_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible stays and 30-day readmission rate for every value of every text column."""
    return category_rates(eligible(spark, data_dir), TEXT_COLUMNS)


_RATES_SQL = _stays_ctes(ELIGIBLE_SQL) + """,
l AS (""" + _union_sql("SELECT '{c}' AS column_name, coalesce({c}, 'Missing') AS value, label FROM eligible", TEXT_COLUMNS) + """),
r AS (SELECT column_name, value, count(*) AS rows, avg(label) AS positive_rate FROM l GROUP BY ALL)"""

TARGET_RATE_BY_CATEGORY_SQL = _RATES_SQL + "\nSELECT * FROM r"


def top_risk_categories(spark: SparkSession, data_dir: str, top: int = 8) -> DataFrame:
    """The ``top`` values of each text column with the highest readmission rate.

    The rank filter becomes a per-partition top-k before the exchange, so each column's
    value list is cut down map-side.
    """
    rates = category_rates(eligible(spark, data_dir), TEXT_COLUMNS)
    w = Window.partitionBy("column_name").orderBy(F.desc("positive_rate"), F.desc("rows"), F.asc("value"))
    ranked = rates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("column_name", F.col("rank").cast("int"), "value", "rows", "positive_rate")


TOP_RISK_CATEGORIES_SQL = _RATES_SQL + """
SELECT column_name, rank, value, rows, positive_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY positive_rate DESC, rows DESC, value) AS rank FROM r
) WHERE rank <= 8"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null, missing, missing percent and distinct values of every column."""
    s = stays(spark, data_dir)
    columns = [n for n, _ in ENCOUNTER_FIELDS]
    long = long_format(s, columns)
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
    prof = per_value.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("__n")).otherwise(0)).alias("non_null"),
        F.sum(F.when(F.col("value").isNull(), F.col("__n")).otherwise(0)).alias("missing"),
    )
    types = spark.createDataFrame([(n, t.simpleString()) for n, t in ENCOUNTER_FIELDS], "column_name string, data_type string")
    out = prof.join(F.broadcast(types), "column_name")
    total = F.col("non_null") + F.col("missing")
    return out.select(
        "column_name",
        "data_type",
        F.col("non_null").cast("long").alias("non_null"),
        F.col("missing").cast("long").alias("missing"),
        (100.0 * F.col("missing") / total).alias("missing_percent"),
        "distinct_values",
    )


def sentinel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of ``?`` and ``Unknown/Invalid`` per text column of the raw export."""
    raw = read_encounters(spark, f"{data_dir}/encounters.parquet")
    aggs = []
    for c in STRING_COLUMNS:
        aggs += [F.count_if(F.col(c) == "?").alias(f"q_{c}"), F.count_if(F.col(c) == "Unknown/Invalid").alias(f"u_{c}")]
    wide = raw.agg(*aggs)
    stack = ", ".join(f"'{c}', q_{c}, u_{c}" for c in STRING_COLUMNS)
    return wide.select(F.expr(f"stack({len(STRING_COLUMNS)}, {stack}) as (column_name, question_marks, unknown_invalid)"))


SENTINEL_COUNTS_SQL = _union_sql(
    "SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = '?') AS question_marks, "
    "count(*) FILTER (WHERE {c} = 'Unknown/Invalid') AS unknown_invalid FROM encounters",
    STRING_COLUMNS,
)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus repeated ids and rows, distinct patients, and patients with several stays."""
    raw = read_encounters(spark, f"{data_dir}/encounters.parquet")
    rows = raw.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("encounter_id").alias("__ids"))
    whole = raw.distinct().agg(F.count(F.lit(1)).alias("__distinct_rows"))
    per_patient = raw.groupBy("patient_nbr").agg(F.count_distinct("encounter_id").alias("__k")).agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(F.col("__k") >= 2).alias("repeat_patients")
    )
    return with_scalars(with_scalars(rows, whole), per_patient).select(
        "rows",
        (F.col("rows") - F.col("__ids")).alias("duplicate_ids"),
        (F.col("rows") - F.col("__distinct_rows")).alias("duplicate_rows"),
        "patients",
        "repeat_patients",
    )


DUPLICATE_AUDIT_SQL = """
SELECT count(*) AS rows, count(*) - count(DISTINCT encounter_id) AS duplicate_ids,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM encounters)) AS duplicate_rows,
  count(DISTINCT patient_nbr) AS patients,
  (SELECT count(*) FROM (SELECT patient_nbr FROM encounters GROUP BY 1 HAVING count(DISTINCT encounter_id) >= 2)) AS repeat_patients
FROM encounters"""


ROWS_PER_ENTITY_QUANTILES = [0.5, 0.75, 0.9, 0.95, 0.99]


def rows_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many patients have k stays, with interpolated percentiles of stays per patient."""
    per_patient = stays(spark, data_dir).groupBy("patient_nbr").agg(F.count(F.lit(1)).alias("k"))
    dist = per_patient.groupBy("k").agg(F.count(F.lit(1)).alias("patients"))
    summary = per_patient.agg(
        F.count(F.lit(1)).alias("__all"),
        F.percentile(F.col("k"), ROWS_PER_ENTITY_QUANTILES).alias("__q"),
    )
    names = ["p50", "p75", "p90", "p95", "p99"]
    return with_scalars(dist, summary).select(
        F.col("k").alias("rows_per_patient"),
        "patients",
        (F.col("patients") / F.col("__all")).alias("share"),
        *[F.col("__q")[i].alias(n) for i, n in enumerate(names)],
    )


ROWS_PER_ENTITY_SQL = _stays_ctes() + """,
p AS (SELECT patient_nbr, count(*) AS k FROM stays GROUP BY 1),
q AS (SELECT quantile_cont(k, 0.5) AS p50, quantile_cont(k, 0.75) AS p75, quantile_cont(k, 0.9) AS p90,
             quantile_cont(k, 0.95) AS p95, quantile_cont(k, 0.99) AS p99, count(*) AS n FROM p)
SELECT k AS rows_per_patient, count(*) AS patients, count(*) / max(n) AS share,
  max(p50) AS p50, max(p75) AS p75, max(p90) AS p90, max(p95) AS p95, max(p99) AS p99
FROM p, q GROUP BY k"""


# ---------------------------------------------------------------- numeric profiles


def _count_long(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    return long_format(eligible(spark, data_dir), COUNT_COLUMNS, keep=keep, cast="double")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, quartiles, max and bias-corrected skew per count."""
    long = _count_long(spark, data_dir)
    mom = moments(long, ["column_name"])
    quart = long.groupBy("column_name").agg(F.percentile(F.col("value"), [0.25, 0.5, 0.75]).alias("__q"))
    return mom.join(quart, "column_name").select(
        "column_name",
        "count",
        "mean",
        "std",
        "min",
        F.col("__q")[0].alias("p25"),
        F.col("__q")[1].alias("p50"),
        F.col("__q")[2].alias("p75"),
        "max",
        "skew",
    )


def _moment_sql(source: str, group: str) -> str:
    return f"""
m AS (SELECT {group}, count(v) AS n, avg(v) AS mu FROM {source} GROUP BY ALL),
c AS (
  SELECT {group}, any_value(n) AS n, any_value(mu) AS mu,
    avg(power(v - mu, 2)) AS m2, avg(power(v - mu, 3)) AS m3, avg(power(v - mu, 4)) AS m4
  FROM {source} JOIN m USING ({group}) GROUP BY ALL
)"""


_LONG_COUNTS_SQL = "l AS (" + _union_sql("SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v, label FROM eligible", COUNT_COLUMNS) + ")"

NUMERIC_SUMMARY_SQL = _stays_ctes(ELIGIBLE_SQL, _LONG_COUNTS_SQL) + "," + _moment_sql("l", "column_name") + """
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max,
  CASE WHEN any_value(c.n) > 2 AND any_value(c.m2) > 0
       THEN any_value(c.m3) / power(any_value(c.m2), 1.5) * sqrt(any_value(c.n) * (any_value(c.n) - 1)) / (any_value(c.n) - 2) END AS skew
FROM l JOIN c USING (column_name) GROUP BY column_name"""


def skew_log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-corrected skewness and kurtosis per count and the log transform it calls for.

    ``log`` when both |skew| and |kurtosis| exceed 2 and at most 2% of values are 0,
    ``log1p`` when they exceed 2 with more zeros, else ``none``.
    """
    long = _count_long(spark, data_dir)
    mom = moments(long, ["column_name"])
    zeros = long.groupBy("column_name").agg(F.avg((F.col("value") == 0).cast("double")).alias("zero_share"))
    out = mom.join(zeros, "column_name")
    heavy = (F.abs(F.col("skew")) > 2) & (F.abs(F.col("kurtosis")) > 2)
    transform = F.when(F.coalesce(heavy, F.lit(False)), F.when(F.col("zero_share") <= 0.02, "log").otherwise("log1p")).otherwise("none")
    return out.select(F.col("column_name"), F.col("skew").alias("skewness"), "kurtosis", "zero_share", transform.alias("transform"))


SKEW_LOG_TRANSFORM_SQL = _stays_ctes(ELIGIBLE_SQL, _LONG_COUNTS_SQL) + "," + _moment_sql("l", "column_name") + """,
s AS (
  SELECT column_name,
    CASE WHEN n > 2 AND m2 > 0 THEN m3 / power(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2) END AS skewness,
    CASE WHEN n > 3 AND m2 > 0 THEN ((n + 1) * (m4 / power(m2, 2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurtosis
  FROM c
),
z AS (SELECT column_name, avg(CAST(v = 0 AS DOUBLE)) AS zero_share FROM l GROUP BY 1)
SELECT column_name, skewness, kurtosis, zero_share,
  CASE WHEN abs(skewness) > 2 AND abs(kurtosis) > 2 THEN CASE WHEN zero_share <= 0.02 THEN 'log' ELSE 'log1p' END
       ELSE 'none' END AS transform
FROM s JOIN z USING (column_name)"""


def class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each count among readmitted and other stays, and their difference."""
    long = _count_long(spark, data_dir, keep=["label"])
    agg = long.groupBy("column_name").agg(
        F.avg(F.when(F.col("label") == 0, F.col("value"))).alias("mean_negative"),
        F.avg(F.when(F.col("label") == 1, F.col("value"))).alias("mean_positive"),
    )
    return agg.withColumn("difference", F.col("mean_positive") - F.col("mean_negative"))


CLASS_MEANS_SQL = _stays_ctes(ELIGIBLE_SQL, _LONG_COUNTS_SQL) + """
SELECT column_name, avg(v) FILTER (WHERE label = 0) AS mean_negative, avg(v) FILTER (WHERE label = 1) AS mean_positive,
  avg(v) FILTER (WHERE label = 1) - avg(v) FILTER (WHERE label = 0) AS difference
FROM l GROUP BY column_name"""


HISTOGRAM_BINS = 30


def histogram(spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Row counts of each count in ``bins`` equal-width bins from its minimum to maximum.

    The bin of a value is floor(bins x (v - min) / (max - min)), the maximum going to the
    last bin; empty bins are listed with 0 rows.
    """
    long = _count_long(spark, data_dir)
    ranges = long.groupBy("column_name").agg(F.min("value").alias("__lo"), F.max("value").alias("__hi"))
    span = F.col("__hi") - F.col("__lo")
    b = F.when(span == 0, F.lit(0)).otherwise(F.least(F.floor(bins * (F.col("value") - F.col("__lo")) / span), F.lit(bins - 1)))
    counts = long.join(F.broadcast(ranges), "column_name").groupBy("column_name", b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    width = span / bins
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        (F.col("__lo") + F.col("bin") * width).alias("bin_low"),
        (F.col("__lo") + (F.col("bin") + 1) * width).alias("bin_high"),
        F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
    )


HISTOGRAM_SQL = _stays_ctes(ELIGIBLE_SQL, _LONG_COUNTS_SQL) + """,
r AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM l GROUP BY 1),
b AS (
  SELECT column_name, CASE WHEN hi = lo THEN 0 ELSE least(floor(30 * (v - lo) / (hi - lo)), 29) END AS bin, count(*) AS rows
  FROM l JOIN r USING (column_name) GROUP BY ALL
),
g AS (SELECT column_name, lo, hi, unnest(range(30)) AS bin FROM r)
SELECT g.column_name, CAST(g.bin AS INT) AS bin, lo + g.bin * (hi - lo) / 30 AS bin_low,
  lo + (g.bin + 1) * (hi - lo) / 30 AS bin_high, coalesce(b.rows, 0) AS rows
FROM g LEFT JOIN b ON g.column_name = b.column_name AND g.bin = b.bin"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier counts per count and class."""
    long = _count_long(spark, data_dir, keep=["label"])
    keys = ["column_name", "label"]
    quart = long.groupBy(*keys).agg(F.percentile(F.col("value"), [0.25, 0.5, 0.75]).alias("__q")).select(
        *keys, F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3")
    )
    fenced = quart.select("*", (F.col("q3") - F.col("q1")).alias("__iqr"))
    lo = F.col("q1") - 1.5 * F.col("__iqr")
    hi = F.col("q3") + 1.5 * F.col("__iqr")
    v = F.col("value")
    whiskers = long.join(F.broadcast(fenced), keys).groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.count_if((v < lo) | (v > hi)).alias("outliers"),
    )
    return whiskers.select(*keys, "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


BOX_STATS_SQL = _stays_ctes(ELIGIBLE_SQL, _LONG_COUNTS_SQL) + """,
q AS (SELECT column_name, label, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM l GROUP BY ALL)
SELECT column_name, label, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM l JOIN q USING (column_name, label) GROUP BY column_name, label"""


DENSITY_POINTS = 200


def class_density(spark: SparkSession, data_dir: str, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of each count per class on an evenly spaced grid.

    Values are first reduced to (value, count) pairs, so the kernel sum costs distinct
    values x grid points per class rather than rows x grid points.
    """
    long = _count_long(spark, data_dir, keep=["label"])
    keys = ["column_name", "label"]
    stats = long.groupBy(*keys).agg(
        F.count("value").alias("__n"),
        F.stddev_samp("value").alias("__s"),
        F.min("value").alias("__lo"),
        F.max("value").alias("__hi"),
    ).filter((F.col("__n") >= 2) & (F.col("__s") > 0))
    h = F.col("__s") * F.pow(F.col("__n").cast("double"), -0.2)
    stats = stats.withColumn("__h", h)
    start = F.col("__lo") - 3 * F.col("__h")
    stop = F.col("__hi") + 3 * F.col("__h")
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).select(
        *keys, "point", "__n", "__h", (start + (stop - start) * F.col("point") / (points - 1)).alias("x")
    )
    values = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("__c"))
    z = (F.col("x") - F.col("value")) / F.col("__h")
    phi = F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    summed = grid.join(values, keys).groupBy(*keys, "point", "x", "__n", "__h").agg(F.sum(F.col("__c") * phi).alias("__k"))
    return summed.select(*keys, "point", "x", (F.col("__k") / (F.col("__n") * F.col("__h"))).alias("density"))


def medication_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drug: stays using it and changing its dose, percentages, and its distinct statuses."""
    e = eligible(spark, data_dir)
    long = long_format(e, DRUG_COLUMNS)
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
    used = F.col("value").isNotNull() & (F.col("value") != "No")
    changed = F.col("value").isin("Up", "Down")
    agg = per_value.groupBy("column_name").agg(
        F.sum(F.when(used, F.col("__n")).otherwise(0)).alias("used"),
        F.sum(F.when(changed, F.col("__n")).otherwise(0)).alias("changed"),
        F.sum("__n").alias("__total"),
        F.array_sort(F.collect_list(F.col("value"))).alias("statuses"),
    )
    return agg.select(
        F.col("column_name").alias("drug"),
        F.col("used").cast("long").alias("used"),
        F.col("changed").cast("long").alias("changed"),
        (100.0 * F.col("used") / F.col("__total")).alias("used_percent"),
        (100.0 * F.col("changed") / F.col("__total")).alias("changed_percent"),
        "statuses",
    )


MEDICATION_USAGE_SQL = _stays_ctes(ELIGIBLE_SQL) + """,
l AS (""" + _union_sql("SELECT '{c}' AS drug, {c} AS value FROM eligible", DRUG_COLUMNS) + """)
SELECT drug, count(*) FILTER (WHERE value <> 'No') AS used, count(*) FILTER (WHERE value IN ('Up', 'Down')) AS changed,
  100.0 * count(*) FILTER (WHERE value <> 'No') / count(*) AS used_percent,
  100.0 * count(*) FILTER (WHERE value IN ('Up', 'Down')) / count(*) AS changed_percent,
  list_sort(list_distinct(list(value) FILTER (WHERE value IS NOT NULL))) AS statuses
FROM l GROUP BY drug"""


CORRELATION_VARIABLES = COUNT_COLUMNS + ["label"]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlations of the counts and the label, all pairs.

    Spearman is Pearson over average ranks: per-variable distinct values get their
    average rank from a distributed running count. When the distinct values are few
    (checked count), the ranks are compiled into map lookups and both matrices come from
    one aggregate of pairwise ``corr`` over one scan; otherwise ranks are joined back by
    value and pivoted to one row per stay.
    """
    e = eligible(spark, data_dir).select("encounter_id", *[F.col(c).cast("double").alias(c) for c in CORRELATION_VARIABLES])
    long = long_format(e, CORRELATION_VARIABLES, keep=["encounter_id"], cast=None)
    distinct = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("__t"))
    before = running_totals(distinct, ["column_name"], ["value"], {"__lower": "__t"}, include_current=False)
    ranks = before.select("column_name", "value", (F.col("__lower") + (F.col("__t") + 1) / 2.0).alias("rank"))
    pairs = [(a, b) for a in CORRELATION_VARIABLES for b in CORRELATION_VARIABLES]

    def stacked(wide: DataFrame, method: str, prefix: str) -> DataFrame:
        stack = ", ".join(f"'{a}', '{b}', `{prefix}{a}__{b}`" for a, b in pairs)
        return wide.select(F.lit(method).alias("method"), F.expr(f"stack({len(pairs)}, {stack}) as (column_a, column_b, corr)"))

    small = collect_small(ranks)
    if small is not None:
        # Few distinct values: ranks become map lookups, and both methods are one
        # aggregate over one scan of the stays.
        by_col: dict[str, list] = {c: [] for c in CORRELATION_VARIABLES}
        for r in small:
            by_col[r["column_name"]] += [F.lit(r["value"]), F.lit(r["rank"])]
        ranked = [
            (F.create_map(*by_col[c])[F.col(c)] if by_col[c] else F.lit(None).cast("double")).alias(f"__r_{c}")
            for c in CORRELATION_VARIABLES
        ]
        wide = e.select(*CORRELATION_VARIABLES, *ranked).agg(
            *[F.corr(a, b).alias(f"p_{a}__{b}") for a, b in pairs],
            *[F.corr(f"__r_{a}", f"__r_{b}").alias(f"s_{a}__{b}") for a, b in pairs],
        )
        both = stacked(wide, "pearson", "p_").unionByName(stacked(wide, "spearman", "s_"))
    else:
        ranked_rows = long.join(ranks, ["column_name", "value"]).groupBy("encounter_id").agg(
            *[F.max(F.when(F.col("column_name") == c, F.col("rank"))).alias(c) for c in CORRELATION_VARIABLES]
        )

        def matrix(df: DataFrame, method: str) -> DataFrame:
            return stacked(df.agg(*[F.corr(a, b).alias(f"{a}__{b}") for a, b in pairs]), method, "")

        both = matrix(e, "pearson").unionByName(matrix(ranked_rows, "spearman"))
    both = both.withColumn("corr", nan_to_null(F.col("corr")))
    strength = both.filter((F.col("method") == "pearson") & (F.col("column_b") == "label")).select(
        F.col("column_a"), F.abs(F.col("corr")).alias("__s")
    )
    order = Window.orderBy(
        F.when(F.col("column_a") == "label", 0).otherwise(1), F.desc_nulls_last("__s"), F.asc("column_a")
    )
    label_rank = strength.withColumn("label_rank", F.row_number().over(order).cast("int")).drop("__s")
    return both.join(F.broadcast(label_rank), "column_a").select("method", "column_a", "column_b", "corr", "label_rank")


def crosstab_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission type by label counts with row, column and grand totals."""
    e = eligible(spark, data_dir).select(
        F.col("admission_type_id").cast("string").alias("category"), F.col("label").cast("string").alias("label")
    )
    cube = e.cube("category", "label").agg(F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("__g"))
    return cube.select(
        F.when(F.col("__g").bitwiseAND(2) > 0, F.lit("All")).otherwise(F.col("category")).alias("category"),
        F.when(F.col("__g").bitwiseAND(1) > 0, F.lit("All")).otherwise(F.col("label")).alias("label"),
        "rows",
    )


CROSSTAB_MARGINS_SQL = _stays_ctes(ELIGIBLE_SQL) + """
SELECT coalesce(CAST(admission_type_id AS VARCHAR), 'All') AS category, coalesce(CAST(label AS VARCHAR), 'All') AS label,
  count(*) AS rows
FROM eligible GROUP BY CUBE (admission_type_id, label)"""


def univariate_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per count: label rate in the inclusive lower and upper quartile tails, and its
    average precision and ROC AUC when the raw value is used as a risk score."""
    long = _count_long(spark, data_dir, keep=["label"])
    quart = long.groupBy("column_name").agg(F.percentile(F.col("value"), [0.25, 0.75]).alias("__q")).select(
        "column_name", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("q3")
    )
    v = F.col("value")
    tails = long.join(F.broadcast(quart), "column_name").groupBy("column_name", "q1", "q3").agg(
        F.count_if(v <= F.col("q1")).alias("low_rows"),
        F.avg(F.when(v <= F.col("q1"), F.col("label"))).alias("low_rate"),
        F.count_if(v >= F.col("q3")).alias("high_rows"),
        F.avg(F.when(v >= F.col("q3"), F.col("label"))).alias("high_rate"),
    )
    curve = M.score_curve(long.select("column_name", F.col("value").alias("score"), "label"), ["column_name"])
    summary = M.curve_summary(curve, ["column_name"]).select("column_name", "average_precision", "roc_auc")
    return tails.join(summary, "column_name")


UNIVARIATE_SIGNAL_SQL = _stays_ctes(ELIGIBLE_SQL, _LONG_COUNTS_SQL) + """,
q AS (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM l GROUP BY 1),
t AS (
  SELECT column_name, any_value(q1) AS q1, any_value(q3) AS q3,
    count(*) FILTER (WHERE v <= q1) AS low_rows, avg(label) FILTER (WHERE v <= q1) AS low_rate,
    count(*) FILTER (WHERE v >= q3) AS high_rows, avg(label) FILTER (WHERE v >= q3) AS high_rate
  FROM l JOIN q USING (column_name) GROUP BY 1
),
d AS (SELECT column_name, v AS threshold, sum(label) AS pos, count(*) - sum(label) AS neg FROM l GROUP BY ALL),
curve AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
    sum(pos) OVER (PARTITION BY column_name) AS P, sum(neg) OVER (PARTITION BY column_name) AS N
  FROM d WINDOW w AS (PARTITION BY column_name ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING)
),
s AS (
  SELECT column_name, CASE WHEN max(P) > 0 THEN sum(pos / P * tp / (tp + fp)) END AS average_precision,
    CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * ((tp - pos) + pos / 2.0)) / (max(P) * max(N)) END AS roc_auc
  FROM curve GROUP BY 1
)
SELECT * FROM t JOIN s USING (column_name)"""


def missingness_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate where each column is recorded versus missing (columns with gaps)."""
    e = eligible(spark, data_dir)
    columns = [n for n, _ in ENCOUNTER_FIELDS]
    aggs = []
    for c in columns:
        present = F.col(c).isNotNull()
        aggs += [
            F.count_if(present).alias(f"pr_{c}"),
            F.avg(F.when(present, F.col("label"))).alias(f"prr_{c}"),
            F.count_if(~present).alias(f"mr_{c}"),
            F.avg(F.when(~present, F.col("label"))).alias(f"mrr_{c}"),
        ]
    wide = e.agg(*aggs)
    stack = ", ".join(f"'{c}', pr_{c}, prr_{c}, mr_{c}, mrr_{c}" for c in columns)
    long = wide.select(
        F.expr(f"stack({len(columns)}, {stack}) as (column_name, present_rows, present_rate, missing_rows, missing_rate)")
    )
    return long.filter(F.col("missing_rows") > 0)


MISSINGNESS_SIGNAL_SQL = _stays_ctes(ELIGIBLE_SQL) + """,
l AS (""" + _union_sql(
    "SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NOT NULL) AS present_rows, "
    "avg(label) FILTER (WHERE {c} IS NOT NULL) AS present_rate, count(*) FILTER (WHERE {c} IS NULL) AS missing_rows, "
    "avg(label) FILTER (WHERE {c} IS NULL) AS missing_rate FROM eligible",
    [n for n, _ in ENCOUNTER_FIELDS],
) + """)
SELECT * FROM l WHERE missing_rows > 0"""


TAIL_COLUMNS = ["diag_1", "diag_2", "diag_3", "medical_specialty", "payer_code"]


def category_tail(spark: SparkSession, data_dir: str, rare_below: int = 100) -> DataFrame:
    """Distinct codes per coded column among eligible stays, and how many are rare."""
    long = long_format(eligible(spark, data_dir), TAIL_COLUMNS).filter(F.col("value").isNotNull())
    per_code = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
    return per_code.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_codes"), F.count_if(F.col("__n") < rare_below).alias("rare_codes")
    )


CATEGORY_TAIL_SQL = _stays_ctes(ELIGIBLE_SQL) + """,
l AS (""" + _union_sql("SELECT '{c}' AS column_name, {c} AS value FROM eligible WHERE {c} IS NOT NULL", TAIL_COLUMNS) + """),
c AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY ALL)
SELECT column_name, count(*) AS distinct_codes, count(*) FILTER (WHERE n < 100) AS rare_codes FROM c GROUP BY 1"""


APPROX_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_numeric_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of each count over all stays (rank error at most n / accuracy)."""
    long = long_format(stays(spark, data_dir), COUNT_COLUMNS, cast="double")
    q = long.groupBy("column_name").agg(F.percentile_approx("value", APPROX_QUANTILES, accuracy).alias("__q"))
    stack = ", ".join(f"{p}D, __q[{i}]" for i, p in enumerate(APPROX_QUANTILES))
    return q.select("column_name", F.expr(f"stack({len(APPROX_QUANTILES)}, {stack}) as (q, value)"))
