"""Diabetes drug statuses and lab results as per-stay counts and flags.

Drug columns hold ``No``, ``Steady``, ``Up`` or ``Down``; labs hold ``None`` (test not
done), ``Norm`` or a high band. Comparisons are exact (case-sensitive) and every flag is
a 0/1 int that is never null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staysight.sources.encounters import DRUG_COLUMNS

# Drug classes and their member columns.
DRUG_CLASSES = {
    "biguanide": ["metformin"],
    "sulfonylurea": ["glimepiride", "glipizide", "glyburide"],
    "meglitinide": ["repaglinide", "nateglinide"],
    "thiazolidinedione": ["pioglitazone", "rosiglitazone"],
    "alpha_glucosidase": ["acarbose", "miglitol"],
    "combination": ["glyburide_metformin", "glipizide_metformin"],
}

# Drugs kept by the ``drop_rare`` medication mode.
COMMON_DRUGS = [
    "metformin",
    "repaglinide",
    "nateglinide",
    "glimepiride",
    "glipizide",
    "glyburide",
    "pioglitazone",
    "rosiglitazone",
    "acarbose",
    "insulin",
    "glyburide_metformin",
]

A1C_HIGH = [">7", ">8"]
A1C_VERY_HIGH = [">8"]
GLUCOSE_HIGH = [">200", ">300"]
GLUCOSE_VERY_HIGH = [">300"]


def _bit(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("int")


def used(status: Column) -> Column:
    """1 when the drug was given (non-null and not ``No``)."""
    return _bit(status.isNotNull() & (status != "No"))


def changed(status: Column) -> Column:
    """1 when the dose went up or down."""
    return _bit(status.isin("Up", "Down"))


def is_status(status: Column, value: str) -> Column:
    return _bit(status == value)


def count_over(columns: list[str], fn) -> Column:
    """Sum of ``fn(column)`` over the named columns, as an int."""
    total = F.lit(0)
    for c in columns:
        total = total + fn(F.col(c))
    return total.cast("int")


def any_over(columns: list[str], fn) -> Column:
    return (count_over(columns, fn) > 0).cast("int")


def count_status(columns: list[str], value: str) -> Column:
    """How many of the named columns hold ``value``.

    Works on one array of all statuses, which takes a small part of the time of adding up a
    comparison for each column. It is built once for all counts of a row.
    """
    statuses = F.array(*columns)
    return F.size(statuses) - F.size(F.array_remove(statuses, value))


def any_status(columns: list[str], value: str) -> Column:
    """1 when one of the named columns holds ``value``."""
    return _bit(F.array_contains(F.array(*columns), value))


def meds_used() -> Column:
    return count_over(DRUG_COLUMNS, used)


def meds_changed() -> Column:
    return count_over(DRUG_COLUMNS, changed)


def medication_detail_columns() -> list[Column]:
    """The 25 status-count, drug-class and insulin columns."""
    cols = [
        (count_status(DRUG_COLUMNS, "No") + F.size(F.array(*DRUG_COLUMNS)) - F.size(F.array_compact(F.array(*DRUG_COLUMNS)))).alias("med_count_no"),
        count_status(DRUG_COLUMNS, "Steady").alias("med_count_steady"),
        count_status(DRUG_COLUMNS, "Up").alias("med_count_up"),
        count_status(DRUG_COLUMNS, "Down").alias("med_count_down"),
        any_status(DRUG_COLUMNS, "Up").alias("any_med_up"),
        any_status(DRUG_COLUMNS, "Down").alias("any_med_down"),
        any_status(DRUG_COLUMNS, "Up").alias("any_med_intensification"),
        any_status(DRUG_COLUMNS, "Down").alias("any_med_deintensification"),
    ]
    for name, members in DRUG_CLASSES.items():
        cols.append(any_over(members, used).alias(f"med_class_{name}_used"))
        cols.append(any_over(members, changed).alias(f"med_class_{name}_changed"))
    insulin = F.col("insulin")
    cols += [
        used(insulin).alias("insulin_used"),
        changed(insulin).alias("insulin_changed"),
        is_status(insulin, "Up").alias("insulin_up"),
        is_status(insulin, "Down").alias("insulin_down"),
        sum_of([any_over(m, used) for m in DRUG_CLASSES.values()]).alias("oral_med_classes_used"),
    ]
    return cols


def sum_of(parts: list[Column]) -> Column:
    total = F.lit(0)
    for p in parts:
        total = total + p
    return total.cast("int")


def lab_columns() -> list[Column]:
    """Measured / high / very high for HbA1c and glucose, and their drug-change products.

    A null lab reads as ``None`` (not measured).
    """
    a1c = F.coalesce(F.col("a1c_result"), F.lit("None"))
    glu = F.coalesce(F.col("max_glu_serum"), F.lit("None"))
    a1c_high = _bit(a1c.isin(A1C_HIGH))
    glu_high = _bit(glu.isin(GLUCOSE_HIGH))
    insulin_changed = changed(F.col("insulin"))
    intensification = any_status(DRUG_COLUMNS, "Up")
    return [
        _bit(a1c != "None").alias("a1c_measured"),
        a1c_high.alias("a1c_high"),
        _bit(a1c.isin(A1C_VERY_HIGH)).alias("a1c_very_high"),
        _bit(glu != "None").alias("glucose_measured"),
        glu_high.alias("glucose_high"),
        _bit(glu.isin(GLUCOSE_VERY_HIGH)).alias("glucose_very_high"),
        (a1c_high * insulin_changed).alias("a1c_high_x_insulin_changed"),
        (glu_high * insulin_changed).alias("glucose_high_x_insulin_changed"),
        (a1c_high * intensification).alias("a1c_high_x_any_med_intensification"),
    ]
