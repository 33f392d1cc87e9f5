"""Diagnosis, age and bucket rules on hand-made values, including junk codes."""

from __future__ import annotations

from pyspark.sql import functions as F

from staysight.functions import demographics as D
from staysight.functions import diagnosis as Dx
from staysight.functions import medication
from staysight.functions.utilization import TOTAL_BINS, VISIT_BINS, count_bucket

CODES = ["428", "785.5", "250.83", "V57", "E885", " 428 ", "", "459.9", "nan", "4O1", "250.", "428..1", "042", None, "250.31", "  "]


def _apply(spark, fn):
    df = spark.createDataFrame([(c,) for c in CODES], "code string")
    return [r[0] for r in df.select(fn(F.col("code"))).collect()]


def test_groups(spark):
    got = dict(zip(CODES, _apply(spark, Dx.group)))
    assert got["428"] == "Circulatory" and got["785.5"] == "Circulatory" and got[" 428 "] == "Circulatory"
    assert got["250.83"] == "Diabetes" and got["250."] == "Diabetes"
    assert got["V57"] == "External/Supplemental" and got["E885"] == "External/Supplemental"
    assert got[""] == "Missing" and got["  "] == "Missing" and got[None] == "Other"
    assert got["459.9"] == "Other" and got["nan"] == "Other" and got["4O1"] == "Other" and got["428..1"] == "Other"


def test_chapters_prefix_and_number(spark):
    ch = dict(zip(CODES, _apply(spark, Dx.chapter)))
    pre = dict(zip(CODES, _apply(spark, Dx.prefix3)))
    num = dict(zip(CODES, _apply(spark, Dx.number)))
    assert ch["428"] == "Circulatory" and ch["V57"] == "Supplementary V" and ch["E885"] == "External E"
    assert ch["042"] == "Infectious" and ch[None] == "Other" and ch[""] == "Missing"
    assert pre["E885"] == "E88" and pre["250.83"] == "250" and pre[None] == "Mis" and pre[""] == "Missing"
    assert num["250.83"] == 250.83 and num["nan"] is None and num["V57"] is None and num["4O1"] is None


def test_comorbidity_gaps(spark):
    df = spark.createDataFrame([("250.31",), ("250.4",), ("42",), ("042",), ("305.02",), ("296.31",)], "code string")
    rows = df.select(
        "code",
        Dx.comorbidity_match([F.col("code")], "diabetes_uncomplicated").alias("du"),
        Dx.comorbidity_match([F.col("code")], "diabetes_complicated").alias("dc"),
        Dx.comorbidity_match([F.col("code")], "aids").alias("aids"),
        Dx.comorbidity_match([F.col("code")], "alcohol_abuse").alias("alc"),
        Dx.comorbidity_match([F.col("code")], "depression").alias("dep"),
    ).collect()
    got = {r["code"]: r for r in rows}
    assert got["250.31"]["du"] == 0 and got["250.31"]["dc"] == 0
    assert got["250.4"]["dc"] == 1
    assert got["42"]["aids"] == 0 and got["042"]["aids"] == 1
    assert got["305.02"]["alc"] == 1 and got["296.31"]["dep"] == 1


def test_age_and_buckets(spark):
    df = spark.createDataFrame([("[0-10)", 0), ("[20-30)", 1), ("[30-40)", 3), ("[90-100)", 5), (None, 1000), ("70-80", -1)], "age string, n int")
    rows = df.select(
        D.age_group_paper(F.col("age")), D.age_midpoint(F.col("age")), D.age_ordinal(F.col("age")),
        count_bucket(F.col("n"), VISIT_BINS), count_bucket(F.col("n"), TOTAL_BINS),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("<=30", 5.0, 1, "0", "0"),
        ("<=30", 25.0, 3, "1", "1"),
        ("30-60", 35.0, 4, "3+", "3-4"),
        (">60", 95.0, 10, "3+", "5+"),
        (">60", None, None, "nan", "nan"),
        (">60", None, None, "nan", "nan"),
    ]


def test_statuses_are_counted_over_all_drugs(spark):
    rows = spark.createDataFrame([("Up", "Up", None), ("No", None, "Steady"), (None, None, None)], "a string, b string, c string")
    counts = [medication.count_status(["a", "b", "c"], v).alias(v) for v in ("Up", "No", "Steady")]
    got = rows.select(*counts, medication.any_status(["a", "b", "c"], "Up").alias("any")).collect()
    assert [tuple(r) for r in got] == [(2, 0, 0, 1), (0, 1, 1, 0), (0, 0, 0, 0)]
