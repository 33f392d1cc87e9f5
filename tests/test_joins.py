"""How joins are planned: two growing tables are both shuffled, a small table of groups is broadcast."""

from __future__ import annotations

import datetime

import pytest

from staysight.operators import metrics, ranking
from staysight.plans import common, evaluation, timeline
from staysight.sources.encounters import ENCOUNTER_SCHEMA
from staysight.sources.scores import SCORE_SCHEMA


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Two stays of one patient, with their dates and scores (made up for these tests)."""
    out = str(tmp_path_factory.mktemp("joins"))
    values = {"long": 1, "integer": 1, "string": "NO"}
    stay = {f.name: values[f.dataType.typeName()] for f in ENCOUNTER_SCHEMA}
    spark.createDataFrame([stay, stay | {"encounter_id": 2}], ENCOUNTER_SCHEMA).write.parquet(f"{out}/encounters.parquet")
    scored = [("m", s, i, i - 1, 0.5) for i, s in [(1, "validation"), (2, "test")]]
    spark.createDataFrame(scored, SCORE_SCHEMA).write.parquet(f"{out}/model_scores.parquet")
    dates = [(i, datetime.date(2020, 1, i)) for i in (1, 2)]
    spark.createDataFrame(dates, "encounter_id long, admitted_on date").write.parquet(f"{out}/stay_dates.parquet")
    return out


@pytest.fixture
def only_marked(spark):
    """Spark broadcasts only what the library asks it to."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def broadcasts(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")


@pytest.mark.parametrize("job", [timeline.episode_readmissions, timeline.return_curve, timeline.recent_history_features])
def test_dates_and_days_of_patients_are_not_broadcast(spark, folder, job):
    plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    big = [line for line in plan.splitlines() if "BroadcastHashJoin" in line and ("encounter_id" in line or "patient_nbr" in line)]
    assert big == []


def test_recorded_splits_are_not_broadcast(spark, folder):
    assert broadcasts(common.eligible_with_split(spark, folder)) == 0


def test_bounds_of_few_groups_are_broadcast(spark, only_marked):
    rows = spark.createDataFrame([("a", i, 1) for i in range(50)] + [("b", 3, 1)], "g string, x long, one int")
    summed = ranking.running_totals(rows, ["g"], ["x"], {"place": "one"}, single_task_rows=10)
    assert broadcasts(summed) == 2  # for the rows and for the sums of their ranges
    assert {(r["g"], r["x"], r["place"]) for r in summed.collect()} == {("a", i, i + 1) for i in range(50)} | {("b", 3, 1)}


def test_group_totals_and_thresholds_are_broadcast(spark, folder, only_marked):
    assert broadcasts(metrics.score_curve(common.scores(spark, folder), ["model"])) == 1
    assert broadcasts(evaluation.threshold_report(spark, folder)) == 2
    assert broadcasts(evaluation.weighted_blend(spark, folder)) == 2
