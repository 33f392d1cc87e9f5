"""Shared fixtures: one local Spark session, the test data folders and a DuckDB oracle."""

from __future__ import annotations

import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["encounters", "model_scores", "trial_results", "incoming_records", "stay_dates"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="staysight-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("staysight-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.staysight.output.dir", os.path.join(scratch, "outputs"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    """Comparable form: timestamps as UTC text, floats rounded, rows sorted by all columns."""
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            ts = out[c]
            if getattr(ts.dt, "tz", None) is not None:
                ts = ts.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = ts.astype(str)
        elif pd.api.types.is_float_dtype(out[c]):
            out[c] = out[c].round(9)
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: str(sorted(v.items())) if isinstance(v, dict) else (str(list(v)) if isinstance(v, (list, np.ndarray)) else v))
    return out.sort_values(list(out.columns), na_position="first").reset_index(drop=True)


def assert_frames_match(spark_pdf: pd.DataFrame, oracle_pdf: pd.DataFrame) -> None:
    assert list(spark_pdf.columns) == list(oracle_pdf.columns)
    a, b = normalise(spark_pdf), normalise(oracle_pdf[spark_pdf.columns])
    assert len(a) == len(b)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y):
            assert np.allclose(x.astype(float), y.astype(float), rtol=1e-9, atol=1e-9, equal_nan=True), c
        else:
            assert (x.astype(str) == y.astype(str)).all(), c
