"""From raw documents to packed training sequences.

Each stage reads what the one before has stored and decides on all of it:

1. documents that read as toxic go;
2. of documents with nearly the same words, the first stays;
3. long passages that an earlier document holds are cut out;
4. documents with passages of a benchmark go;
5. the rest is tokenised and packed into sequences.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.llm import decontamination, packing, repeats, shingle_join, toxicity
from staysight.plans.common import output_dir

#: Passages of 50 words have at least as many bytes.
PASSAGE_BYTES = 100


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the classifier, trained on the folder's labels, takes as ordinary."""
    known = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = toxicity.train(known, toxicity.training_labels(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to four fifths or more."""
    return shingle_join.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that one with a smaller id holds."""
    return repeats.remove_repeats(docs, PASSAGE_BYTES).withColumn("n_chars", F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages of the folder's benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4,096 tokens."""
    return packing.pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder, storing the result of each."""
    folder = output_dir(spark, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
