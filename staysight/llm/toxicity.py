"""Toxicity classification by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text. A document
is read in windows of words; a window that the toxic dictionary compresses better than the
ordinary one is evidence of toxicity. The bytes saved over all windows, for the root of their
number, are compared with a threshold calibrated on labelled documents that neither
dictionary has seen.

The dictionaries hold words and beginnings of words of any length, as languages that inflect
or compound seldom repeat a whole word. A word enters its window as the fixed-width code of
its most telling known part, so one that is unknown to both dictionaries costs the same
under either and only known vocabulary moves the distance.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Beginnings of words are told apart by up to so many characters, and then by the whole word.
PART_CHARS = 8
CODE_BYTES = 16
#: Word parts that a task counts before it hands them on.
COUNTED_PARTS = 200_000
WINDOW_WORDS = 32
PUNCTUATION = ".,;:!?*#$%&|<>()[]\"'"
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")


@dataclass(frozen=True)
class ToxicityModel:
    """The words and word parts of both dictionaries, the most telling last, and the calibrated scale of the distance."""

    toxic: tuple[str, ...]
    ordinary: tuple[str, ...]
    threshold: float
    slope: float


def _words(text: str | None) -> list[str]:
    """The words of a text. Where a script has no spaces, one may start at every character."""
    words = (text or "").lower().split()
    if text and not text.isascii() and UNSPACED.search(text):
        split = []
        for word in words:
            at = 0
            for run in UNSPACED.finditer(word):
                split += [word[at : run.start()]] if run.start() > at else []
                split += [run[0][i : i + PART_CHARS] for i in range(len(run[0]))]
                at = run.end()
            split += [word[at:]] if at < len(word) else []
        return split
    return words


def _parts(word: str) -> list[str]:
    """A word's beginnings from two characters on, and the word."""
    word = word.strip(PUNCTUATION)
    return [*(word[:k] for k in range(2, min(len(word), PART_CHARS + 1))), word]


def _code(part: str) -> bytes:
    return hashlib.blake2b(part.encode("utf-8", "surrogatepass"), digest_size=CODE_BYTES).digest()


def _distance(toxic: tuple[str, ...], ordinary: tuple[str, ...]):
    """A function from text to the bytes that the toxic dictionary saves over its windows.

    Chance matches add up with the root of a text's length, so the sum is divided by it.
    """
    # Toxic parts outrank ordinary ones, and more telling parts less telling ones.
    rank = {part: k for k, part in enumerate((*ordinary, *toxic))}

    @lru_cache(maxsize=1 << 19)
    def code(word: str) -> bytes:
        parts = _parts(word)
        known = [p for p in parts if p in rank]
        return _code(max(known, key=rank.__getitem__) if known else parts[-1])

    def sizer(parts: tuple[str, ...]):
        # Below eight bytes zstandard takes no dictionary.
        content = b"".join(map(_code, parts)) or bytes(8)
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=1)
        return zstandard.ZstdCompressor(level=1, dict_data=data, write_content_size=False).compress

    in_toxic, in_ordinary = sizer(toxic), sizer(ordinary)

    def distance(text: str | None) -> float:
        codes, total = [code(w) for w in _words(text)], 0
        for i in range(0, len(codes), WINDOW_WORDS):
            window = b"".join(codes[i : i + WINDOW_WORDS])
            total += max(0, len(in_ordinary(window)) - len(in_toxic(window)))
        return total / math.sqrt(max(1, -(-len(codes) // WINDOW_WORDS)))

    return distance


def train(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 8000,
    dictionary_parts: int = 2000,
    min_share: float = 0.02,
    min_ratio: float = 12.0,
) -> ToxicityModel:
    """Train both dictionaries and the threshold on ``labels`` (``doc_id``, ``toxic``).

    At most ``per_class`` labelled documents of each class are read, chosen by a hash of
    their id. Half of them fill the dictionaries with word parts that occur in at least
    ``min_share`` of one class's documents and ``min_ratio`` times as often as in the other's
    (at most ``dictionary_parts`` per dictionary); the other half calibrates the threshold.
    Null labels and ids are ignored. Without examples of both classes nothing is toxic.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    order = F.xxhash64("doc_id")
    sample = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).distinct().orderBy(order, "doc_id").limit(per_class)
        sample = part if sample is None else sample.unionByName(part)
    # Two ids and labels of 12 bytes each per class slot: a few hundred kilobytes at most.
    sample = F.broadcast(sample.withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))))
    texts = docs.select("doc_id", "text").join(sample, "doc_id").select("toxic", "half", "text")

    def count_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows(label: int, counts: dict[str, int], n_docs: int) -> pd.DataFrame:
            parts = [p.encode("utf-8", "surrogatepass") for p in counts]
            return pd.DataFrame({"toxic": label, "part": [*parts, None], "n": [*counts.values(), n_docs]})

        for batch in batches:
            for label, group in batch.groupby("toxic"):
                counts, n_docs = {}, 0
                for text in group["text"]:
                    n_docs += 1
                    for part in {p for w in set(_words(text)) for p in _parts(w)}:
                        counts[part] = counts.get(part, 0) + 1
                    if len(counts) >= COUNTED_PARTS:
                        yield rows(label, counts, n_docs)
                        counts, n_docs = {}, 0
                yield rows(label, counts, n_docs)

    counts = (
        texts.where("half = 0")
        .mapInPandas(count_parts, "toxic int, part binary, n long")
        .groupBy("part")
        .agg(
            F.coalesce(F.sum(F.when(F.col("toxic") == 1, F.col("n"))), F.lit(0)).alias("bad"),
            F.coalesce(F.sum(F.when(F.col("toxic") == 0, F.col("n"))), F.lit(0)).alias("good"),
        )
    )
    counts = counts.persist()
    sizes = counts.where("part is null").first()
    bad_docs, good_docs = (sizes["bad"], sizes["good"]) if sizes else (0, 0)
    if not bad_docs or not good_docs:
        counts.unpersist()
        return ToxicityModel((), (), 1.0, 1.0)

    def typical(own: str, other: str, own_docs: int, other_docs: int) -> tuple[str, ...]:
        share, rest = F.col(own) / own_docs, (F.col(other) + 0.5) / other_docs
        chosen = (
            counts.where((F.length("part") > 0) & (F.col(own) >= 3) & (share >= min_share) & (share >= min_ratio * rest))
            .orderBy((F.col(own) * F.log(share / rest)).desc(), "part")
            .limit(dictionary_parts)
            .collect()
        )
        # zstandard looks at the end of a dictionary first.
        return tuple(bytes(row["part"]).decode("utf-8", "surrogatepass") for row in reversed(chosen))

    toxic, ordinary = typical("bad", "good", bad_docs, good_docs), typical("good", "bad", good_docs, bad_docs)
    counts.unpersist()

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        distance = _distance(toxic, ordinary)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "distance": [distance(t) for t in batch["text"]]})

    held = texts.where("half = 1").mapInPandas(measure, "toxic int, distance double").toPandas()
    return ToxicityModel(toxic, ordinary, *_calibrate(held))


def _calibrate(held: pd.DataFrame) -> tuple[float, float]:
    """The distance that parts the classes best (balanced accuracy), and the slope around it."""
    bad, good = (np.sort(held.loc[held["toxic"] == c, "distance"].to_numpy()) for c in (1, 0))
    if not len(bad) or not len(good):
        return 1.0, 1.0
    cuts = np.unique(np.concatenate([bad, good]))
    cuts = np.append((cuts[:-1] + cuts[1:]) / 2, cuts[-1] + 1.0)
    right = 1 - np.searchsorted(bad, cuts) / len(bad) + np.searchsorted(good, cuts) / len(good)
    threshold = float(max(cuts[int(np.argmax(right))], 0.5))
    return threshold, 2.0 / threshold


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The toxicity of a text from 0 to 1; 0.5 is the calibrated threshold. Null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        distance = _distance(model.toxic, model.ordinary)
        for texts in batches:
            yield pd.Series([1 / (1 + math.exp(min(60.0, model.slope * (model.threshold - distance(t))))) for t in texts], dtype=float)

    return score(text)


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels of the four fifths of documents that a model may learn from."""
    return labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of a corpus folder for toxicity.

    Returns one row per input row: ``doc_id``, ``held_out`` (no label of it was used),
    ``score`` and ``predicted``. A null text scores as an empty one; a null id is held out.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs, training_labels(spark.read.parquet(f"{data_dir}/labels.parquet")))
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    scored = docs.select("doc_id", held.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
