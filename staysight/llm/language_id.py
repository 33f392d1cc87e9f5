"""Telling the language of a text by the n-grams that are typical of each language.

A Bloom filter is stored bit-sliced: each slot holds a bit for every language. An n-gram's
probes, combined by AND, give at once all languages that it is typical of. A document's
n-grams are counted per language, less the hits that chance brings to a full filter, and the
language with the highest count wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysight.llm.blocks import mix
from staysight.session import cut_lineage

#: Lengths of the n-grams, in characters.
SIZES = (1, 2, 3)
PROBES = 3
SLOTS_PER_ENTRY = 8
#: Characters that are read at a time.
SLICE = 1 << 20
UNKNOWN = "und"
#: ASCII letters stay, all other ASCII characters part words.
_READ = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256))

#: The bits of each byte, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


@dataclass(frozen=True)
class LanguageFilter:
    """The learned ``languages``, commonest first, and a row of their bits for each slot."""

    languages: tuple[str, ...]
    slots: np.ndarray

    def chance(self) -> np.ndarray:
        """The share of unknown n-grams that each language's slice takes for known."""
        bits = np.unpackbits(self.slots, axis=1, bitorder="little")[:, : len(self.languages)]
        return bits.mean(axis=0) ** PROBES


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Numbers of all n-grams of a text, in parts. Case, digits and ASCII punctuation don't count."""
    words = text.lower().encode("utf-8", "replace").translate(_READ).split()
    codes = np.frombuffer(b" ".join([b"", *words, b""]).decode().encode("utf-32-le"), "<u4").astype(np.uint64)
    for start in range(0, len(codes), SLICE):
        part = codes[start : start + SLICE + max(SIZES) - 1]
        keys = np.zeros(len(part), np.uint64)
        for size in range(1, max(SIZES) + 1):
            ends = part[size - 1 :]
            keys = mix(keys[: len(ends)] + ends + np.uint64(1))
            if size in SIZES:
                yield keys[:SLICE]


def _probes(keys: np.ndarray, slots: int) -> Iterator[np.ndarray]:
    step = mix(keys) | np.uint64(1)
    for k in range(PROBES):
        yield ((keys + np.uint64(k) * step) >> np.uint64(32)) % np.uint64(slots)


def build_filter(languages: list[str], keys: np.ndarray, owners: np.ndarray) -> LanguageFilter:
    """A filter in which each key is typical of the language with the number in ``owners``."""
    size = SLOTS_PER_ENTRY * int(np.bincount(owners, minlength=1).max()) + 64
    slots = np.zeros((size, -(-max(1, len(languages)) // 8)), np.uint8)
    for slot in _probes(keys, size):
        np.bitwise_or.at(slots, (slot, owners >> 3), np.uint8(1) << (owners & 7).astype(np.uint8))
    return LanguageFilter(tuple(languages), slots)


def _joined(texts: pd.Series) -> Iterator[str]:
    """Texts joined up to a bounded length, so that an n-gram is counted once for many."""
    parts, size = [], 0
    for text in texts:
        parts.append(text)
        size += len(text)
        if size >= SLICE:
            yield "\n".join(parts)
            parts, size = [], 0
    yield "\n".join(parts)


def learn(docs: DataFrame, per_language: int = 20_000, max_languages: int = 256, min_share: float = 1e-4, min_ratio: float = 0.5) -> LanguageFilter:
    """Learn from the texts and the ``lang`` of labelled documents.

    About ``per_language`` documents of each of the ``max_languages`` commonest languages are
    read, chosen by a hash of their id. An n-gram is typical of a language if it makes up
    ``min_share`` of the language's n-grams, and at least ``min_ratio`` times the share that it
    has where it is commonest. So no language has more than ``1 / min_share`` of them, whatever
    the size of the corpus. Rows without a text, language or id teach nothing.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    languages = [row["lang"] for row in sizes]
    if not languages:
        return build_filter([], np.zeros(0, np.uint64), np.zeros(0, np.int64))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for text in _joined(texts):
                    for keys in ngrams(text):
                        found, n = np.unique(keys, return_counts=True)
                        yield pd.DataFrame({"lang": lang, "ngram": found.view(np.int64), "n": n})

    shares = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], per_language / row["count"])])
    taken = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < shares[F.col("lang")] * (1 << 30))
    counts = taken.select("lang", "text").mapInPandas(count, "lang string, ngram long, n long")
    counts = cut_lineage(counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rated = counts.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total")).where(F.col("share") >= min_share)
    most = F.max("share").over(Window.partitionBy("ngram"))
    typical = rated.withColumn("most", most).where(F.col("share") >= min_ratio * F.col("most")).select("lang", "ngram").toPandas()
    owners = typical["lang"].map({lang: k for k, lang in enumerate(languages)})
    return build_filter(languages, typical["ngram"].to_numpy(np.int64).view(np.uint64), owners.to_numpy(np.int64))


def evidence(text: str, known: LanguageFilter, chance: np.ndarray) -> np.ndarray:
    """How many n-grams of a text are typical of each language, without those that chance explains."""
    hits, total = np.zeros((known.slots.shape[1], 256), np.int64), 0
    for keys in ngrams(text):
        first, *others = _probes(keys, len(known.slots))
        masks = known.slots[first]
        for slot in others:
            masks &= known.slots[slot]
        hits += [np.bincount(column, minlength=256) for column in masks.T]
        total += len(keys)
    counts = (hits @ _BITS).ravel()[: len(chance)]
    return np.maximum(0, (counts - total * chance) / (1 - chance))


def identify(docs: DataFrame, known: LanguageFilter) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row.

    The score is how far the best language is ahead of the second, as a share of its evidence.
    A text without evidence gets the commonest language and a score of 0. A text that is null
    or has no letter is ``und`` with a score of 0, and so is any text if no language is known.
    Repeated rows stay repeated.
    """

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chance = known.chance()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                if not len(chance) or not text or not any(map(str.isalpha, text)):
                    rows.append((UNKNOWN, 0.0))
                    continue
                found = evidence(text, known, chance)
                best = int(found.argmax())
                second = np.delete(found, best).max(initial=0)
                rows.append((known.languages[best], 1 - second / found[best] if found[best] else 0.0))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"]).assign(doc_id=batch["doc_id"].astype("Int64").to_numpy())

    return docs.select("doc_id", "text").mapInPandas(judge, "lang_pred string, score double, doc_id long").select("doc_id", "lang_pred", "score")


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document of a corpus folder, learned from two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))
    found = identify(docs, learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
