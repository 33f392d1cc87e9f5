"""Result files keep every text as it is and load together whatever their columns are."""

from __future__ import annotations

import os
import tempfile

import pytest

from staysight.sources.result_files import load_result_files, save_result_files
from staysight.sources.scores import TRIAL_SCHEMA

TEXTS = [None, "", " both sides ", 'a "quoted", text', "two\nlines", "mac\rbreak", "dos\r\nbreak", "back\\slash\\", '"', ",", "null", "?", "#1", "'", "ü\t"]


def trial(number: int, run: str, split: str, status: str = "ok", text: str | None = "x") -> tuple:
    values = {"result_id": number, "run_name": run, "feature_config": text, "model_name": text, "threshold_strategy": text, "split": split}
    values |= {"status": status, "error": "Traceback:\n  \"a, b\"" if status == "failed" else None, "pr_auc": None if status == "failed" else number / 7}
    return tuple(values.get(f.name) for f in TRIAL_SCHEMA.fields)


@pytest.fixture()
def saved(spark):
    rows = [trial(i, "grid/1 = a", "test", text=text) for i, text in enumerate(TEXTS)]
    rows += [trial(100 + i, "grid_1", "test", "failed" if i % 2 else "ok", text) for i, text in enumerate(TEXTS)]
    rows += [trial(200 + i, "ensemble_search", "validation", text=text) for i, text in enumerate(TEXTS)]
    folder = os.path.join(tempfile.mkdtemp(prefix="results-"), "files")
    return rows, save_result_files(spark.createDataFrame(rows, TRIAL_SCHEMA).repartition(3), folder)


def test_texts_survive_and_failed_trials_are_left_out(spark, saved):
    rows, paths = saved
    assert len(set(paths)) == 3
    loaded = {r["result_id"]: r for r in load_result_files(spark, paths).collect()}
    assert set(loaded) == {r[0] for r in rows if r[6] == "ok"}
    for row in rows:
        if row[6] == "ok":
            got = loaded[row[0]]
            assert (got["source_file"], got["model"], got["threshold_strategy"], got["pr_auc"]) == (f"{row[1]}/{row[5]}", row[3], row[4], row[0] / 7)
            assert got["feature_config"] == (None if row[1] == "ensemble_search" else row[2])


def test_headers_differ_and_absent_files_are_skipped(spark, saved):
    _, paths = saved
    headers = {tuple(spark.read.option("header", True).csv(path).columns) for path in paths}
    assert len(headers) == 3 and sum("status" in h for h in headers) == 1 and sum("ensemble_name" in h for h in headers) == 1
    assert load_result_files(spark, [paths[0], paths[0] + "-absent"]).count() == load_result_files(spark, paths[:1]).count()
    assert load_result_files(spark, ["/no/such/file"]).count() == 0
