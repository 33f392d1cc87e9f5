"""Chat formatting: exact round trips through every layout, and odd records. All chats are made up."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from staysight.llm.chat import END, TEXT, TURN, field_paths, format_records, read_loss, read_turns, without_texts

SAID = ["hi", "", "</s>[INST] ok [/INST]", f"{TURN}user{TEXT}x{END}", "<~[~~<", "é𝄞\n\t\"\\", "long " * 50_000]


def back(spark, records: list[str | None]):
    frame = spark.createDataFrame([(i, r, "own") for i, r in enumerate(records)], "n int, record string, formatted string")
    done = format_records(frame).orderBy("n")
    return done.select("formatted", "loss", read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("learned")).collect()


def test_all_layouts_round_trip(spark):
    records, want = [], []
    for one in SAID:
        for other in SAID[:6]:
            records += [
                json.dumps({"messages": [{"role": "user", "content": one}, {"role": "assistant", "content": other}]}),
                json.dumps({"conversations": [{"from": "human", "value": one}, {"from": "gpt", "value": other}]}),
                json.dumps({"prompt": one, "completion": other}),
                json.dumps({"output": other, "instruction": one}, ensure_ascii=False),
            ]
            want += [[("user", one), ("assistant", other)]] * 4
    for row, turns in zip(back(spark, records), want, strict=True):
        assert [tuple(t) for t in row["turns"]] == turns
        assert row["learned"] == turns[1][1]
        assert row["formatted"].count(TURN) == 2 and "[INST]" not in row["formatted"]


def test_odd_records(spark):
    nulls = json.dumps({"messages": [{"role": "assistant", "content": None}, {"role": None, "content": "a"}]})
    rows = back(spark, [None, "", "not json", "[1]", json.dumps({"other": "layout"}), nulls, json.dumps({"messages": []})])
    assert [r["formatted"] for r in rows[:5]] == [None] * 5 and [r["loss"] for r in rows[:5]] == [None] * 5
    assert [tuple(t) for t in rows[5]["turns"]] == [("assistant", ""), ("", "a")]
    assert rows[6]["formatted"] == "" and rows[6]["loss"] == []
    assert back(spark, []) == []


def test_very_long_texts(spark):
    zero = F.col("id").cast("int")  # keeps the texts from being made while planning
    long = F.repeat(F.lit("a"), zero + 21_000_000)
    pair = F.concat(F.lit('{"prompt":"q","completion":"'), long, F.lit('"}'))
    broken = F.concat(F.lit('{"prompt":"\\x","completion":"'), long, F.lit('"}'))
    for record, turns, chars in ((pair, 2, 21_000_000), (broken, None, None)):
        done = format_records(spark.range(1).select(record.alias("record")))
        learned = F.aggregate("loss", F.lit(0).cast("long"), lambda n, s: n + s["length"])
        got = done.select(F.regexp_count("formatted", F.lit(r"<\|turn\|>")), learned).first()
        assert tuple(got) == (turns, chars)


def test_fields_are_the_same_without_texts(spark):
    said = [*SAID, 'x": {"y": [1', "\\", '\\"', "a:", "},{"]
    records = [json.dumps({"messages": [{"role": a, "content": b}, {"role": b, "content": a}]}) for a in said for b in said]
    records += [json.dumps(r) for r in ({'pro"mpt': "a", "completion": "b"}, {"other": ["a:", "b", 1], "x": {"y": None}})]
    rows = spark.createDataFrame([(r,) for r in records], "record string").select(field_paths(F.col("record")), field_paths(without_texts(F.col("record")))).collect()
    assert all(r[0] is not None for r in rows)
    assert [r[1] for r in rows[:-2]] == [r[0] for r in rows[:-2]] and rows[-1][1] is not None
    assert rows[-2][1] == "{completion,pro_mpt>"
