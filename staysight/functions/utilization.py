"""Prior-visit counts, stay length and medication load as totals, bins and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staysight.functions.demographics import age_midpoint


def service_utilization() -> Column:
    return F.col("number_outpatient") + F.col("number_emergency") + F.col("number_inpatient")


def log1p_of(c: Column) -> Column:
    return F.log1p(c.cast("double"))


def count_bucket(value: Column, bins: list[tuple[int, int, str]]) -> Column:
    """Right-closed bins ``(lo, hi]`` -> label; a value outside every bin gives ``nan``.

    A null count also gives ``nan``, as an out-of-range value does.
    """
    expr = None
    for lo, hi, label in bins:
        cond = (value > lo) & (value <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("nan"))


# Right-closed bins for prior inpatient / emergency visits and for the visit total.
VISIT_BINS = [(-1, 0, "0"), (0, 1, "1"), (1, 2, "2"), (2, 999, "3+")]
TOTAL_BINS = [(-1, 0, "0"), (0, 1, "1"), (1, 2, "2"), (2, 4, "3-4"), (4, 999, "5+")]


def utilization_columns() -> list[Column]:
    """The 26 utilisation values, thresholds, per-day ratios and products."""
    inp = F.col("number_inpatient")
    em = F.col("number_emergency")
    out = F.col("number_outpatient")
    stay = F.col("time_in_hospital")
    meds = F.col("num_medications")
    labs = F.col("num_lab_procedures")
    procs = F.col("num_procedures")
    mid = age_midpoint(F.col("age"))
    acute = inp + em
    weighted = 2.0 * inp + 1.5 * em + out
    per_day = stay + 1

    def bit(c: Column) -> Column:
        return F.coalesce(c, F.lit(False)).cast("int")

    elderly70 = bit(mid >= 70)
    elderly80 = bit(mid >= 80)
    long7 = bit(stay >= 7)
    poly15 = bit(meds >= 15)
    freq_acute = bit(acute >= 2)
    return [
        mid.alias("age_midpoint"),
        acute.alias("prior_acute_visits"),
        F.log1p(acute.cast("double")).alias("log1p_prior_acute_visits"),
        weighted.alias("weighted_prior_utilization"),
        elderly70.alias("elderly_70_plus"),
        elderly80.alias("very_elderly_80_plus"),
        bit(inp > 0).alias("has_prior_inpatient"),
        bit(em > 0).alias("has_prior_emergency"),
        bit(out > 0).alias("has_prior_outpatient"),
        bit(inp >= 2).alias("frequent_inpatient"),
        freq_acute.alias("frequent_acute_user"),
        long7.alias("long_stay_7_plus"),
        bit(stay >= 10).alias("very_long_stay_10_plus"),
        poly15.alias("polypharmacy_15_plus"),
        bit(meds >= 20).alias("polypharmacy_20_plus"),
        bit(labs >= 50).alias("many_labs_50_plus"),
        bit(procs >= 2).alias("procedures_2_plus"),
        (labs / per_day).alias("labs_per_day"),
        (meds / per_day).alias("meds_per_day"),
        (procs / per_day).alias("procedures_per_day"),
        (weighted / per_day).alias("utilization_per_day"),
        (mid * acute).alias("age_x_prior_acute"),
        (mid * inp).alias("age_x_inpatient"),
        (long7 * poly15).alias("long_stay_x_polypharmacy"),
        (elderly70 * bit(inp > 0)).alias("elderly_x_prior_inpatient"),
        (elderly70 * freq_acute).alias("elderly_x_frequent_acute"),
    ]
