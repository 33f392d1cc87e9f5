"""The stored patient history doesn't depend on order, batch size, restarts or repeats."""

from __future__ import annotations

import os
import random
import tempfile

from staysight.sources.encounters import COUNT_COLUMNS, ENCOUNTER_SCHEMA, stays_from_export
from staysight.streaming.history import summarize_patients, update_history


def stay(rng: random.Random, number: int) -> tuple:
    values = {"encounter_id": number, "patient_nbr": rng.choice([7, 7, 7, *range(20)]), "readmitted": rng.choice(["<30", ">30", "NO"])}
    values |= {c: rng.randrange(9) for c in COUNT_COLUMNS} | {"discharge_disposition_id": rng.choice([1, 1, 1, 11, 20])}
    return tuple(values.get(name) for name in ENCOUNTER_SCHEMA.names)


def arrive(spark, folder: str, name: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, ENCOUNTER_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_history_equals_one_pass_over_all_stays(spark):
    rng = random.Random(12)
    stays = [stay(rng, k) for k in range(300)]
    want = sorted(map(tuple, summarize_patients(stays_from_export(spark.createDataFrame(stays, ENCOUNTER_SCHEMA))).collect()))
    assert sum(row[1] for row in want) == sum(s[ENCOUNTER_SCHEMA.names.index("discharge_disposition_id")] == 1 for s in stays)
    for files_per_batch in (1, None):
        shuffled = rng.sample(stays, len(stays))
        source, target = (tempfile.mkdtemp(prefix="history-") for _ in range(2))
        for k in range(3):
            arrive(spark, source, f"part{k}", shuffled[k * 60 : k * 60 + 60])
        update_history(spark, f"{source}/*.parquet", target, files_per_batch)
        # The rest comes after a restart, along with repeats of early stays.
        arrive(spark, source, "late", shuffled[180:] + shuffled[:90])
        got = update_history(spark, f"{source}/*.parquet", target, files_per_batch)
        assert sorted(map(tuple, got.collect())) == want
        again = update_history(spark, f"{source}/*.parquet", target, files_per_batch)
        assert sorted(map(tuple, again.collect())) == want
        assert len(os.listdir(f"{target}/states")) >= 2
