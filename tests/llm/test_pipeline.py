"""All stages of the corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder: str, name: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_planted_documents_go_and_clean_ones_stay(spark):
    rng = random.Random(15)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    # Insults are invented words, so that the test holds no real ones.
    toxic = [f"{prose(20)} zzgrubax vvulmok {prose(10)} zzgrubax qqtarsil" for _ in range(60)]
    clean = [prose(60) for _ in range(150)]
    passage, question = prose(60), prose(25)
    copy = f"{clean[0]} {word()}"
    texts = [*clean, *toxic, copy, f"{prose(40)} {passage} {prose(40)}", f"{prose(40)} {passage} {prose(40)}", f"{prose(30)} {question} {prose(30)}", None, ""]
    folder = tempfile.mkdtemp(prefix="pipeline-")
    write(spark, folder, "documents", [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], DOCUMENTS)
    write(spark, folder, "labels", [(i, 1, int(i >= 150)) for i in range(205)], "doc_id long, quality int, toxic int")
    write(spark, folder, "benchmark", [(1, question)], "item_id long, text string")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number < 4:
            assert docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
            kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(range(150)) <= set(kept["toxicity"]) and not set(range(150, 210)) & set(kept["toxicity"])
    assert len({0, 210} & set(kept["near duplicates"])) == 1 and set(range(1, 150)) <= set(kept["near duplicates"])
    assert passage in kept["repeated passages"][211] and passage not in kept["repeated passages"][212]
    assert question not in (kept["benchmark passages"].get(213) or "")
    assert all(kept["benchmark passages"][i] == clean[i] for i in range(1, 150))
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").isEmpty()
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(kept["benchmark passages"])
