"""The CSV export reader: an exact round trip through CSV gives the same stays."""

from __future__ import annotations

import os
import tempfile

from staysight.sources.encounters import (
    read_encounters,
    read_encounters_csv,
    stays_from_export,
    write_encounters_csv,
)
from tests.conftest import assert_frames_match


def test_csv_round_trip_gives_the_same_stays(spark, sf0001):
    raw = read_encounters(spark, os.path.join(sf0001, "encounters.parquet"))
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-export-"), "encounters")
    write_encounters_csv(raw, folder)
    back = read_encounters_csv(spark, folder)
    assert back.count() == raw.count()
    assert_frames_match(stays_from_export(back).toPandas(), stays_from_export(raw).toPandas())


def test_csv_keeps_none_and_empty_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-cells-")
    path = os.path.join(folder, "cells.csv")
    with open(path, "w") as f:
        f.write('a,b\nNone,?\n"",x\n')
    got = spark.read.option("header", True).option("nullValue", "?").option("emptyValue", "").schema("a string, b string").csv(path)
    rows = sorted((r["a"], r["b"]) for r in got.collect())
    assert rows == [("", "x"), ("None", None)]
