"""Wide tables are written once and read by column; stays and ingest shuffle their rows once."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from staysight.session import stored
from staysight.sources.encounters import ENCOUNTER_SCHEMA, stays_from_export


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _export(spark, *changes: dict):
    """Stays made up for these tests, one for each set of changed values."""
    values = {"long": 1, "integer": 1, "string": "NO"}
    stay = {f.name: values[f.dataType.typeName()] for f in ENCOUNTER_SCHEMA}
    return spark.createDataFrame([stay | change for change in changes], ENCOUNTER_SCHEMA)


def test_stored_rows_keep_their_features_and_are_read_by_column(spark):
    rows = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(spark.createDataFrame([(1.0, 2.0)], "a double, b double"))
    kept = stored(rows)
    assert kept.collect() == rows.collect()
    assert kept.schema["features"].metadata == rows.schema["features"].metadata
    assert "ReadSchema: struct<b:double>" in _plan(kept.select("b"))


def test_copies_of_a_stay_count_once_without_sorting_rows_before_the_shuffle(spark):
    stays = stays_from_export(_export(spark, {}, {}, {"encounter_id": 2, "race": "?"}))
    assert "SortAggregate" not in _plan(stays)
    assert {(r["encounter_id"], r["race"]) for r in stays.collect()} == {(1, "NO"), (2, None)}
    assert stays.count() == 2
