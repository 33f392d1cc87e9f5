"""Drawing the documents that look most like a target text, by hashed n-gram importance.

Words and pairs of neighbouring words are the features; a feature's bucket is the CRC-32 of
its text. A bucket that is commoner in the target than in the corpus raises the weight of the
documents that hold it. Weights with Gumbel noise, taken from the top, are a draw without
replacement in proportion to the importance.

Texts are read by an Aho-Corasick automaton over their distinct words, each with a delimiter
on both sides. It carries the CRC and the length of each word, so a word is hashed once, and
the CRC of a pair follows from those of its words without touching the text again.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysight.session import cut_lineage

BUCKETS = 10_000
#: Bytes of text that one automaton reads.
CHUNK = 1 << 20
#: Longer words enter the automaton under a short name.
LONG_WORD = 1000
#: The payload at the end of a text; no word has a length of 0.
END = 0
#: Letters and digits as they are, A-Z as a-z, all other ASCII characters as a space.
_READ = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


@lru_cache(maxsize=1)
def _advances() -> np.ndarray:
    """For each power of two, a table of what so many further zero bytes make of each byte of a CRC."""
    tables = np.zeros((32, 4, 256), np.uint32)
    zero = zlib.crc32(b"\0")
    tables[0] = [[zlib.crc32(b"\0", value << 8 * place) ^ zero for value in range(256)] for place in range(4)]
    for k in range(1, 32):
        tables[k] = _apply(tables[k - 1], tables[k - 1])
    return tables


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    low, high = table[0][crc & 255] ^ table[1][crc >> 8 & 255], table[2][crc >> 16 & 255] ^ table[3][crc >> 24]
    return low ^ high


def join_crcs(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of joined texts from the CRCs of both and the byte length of the second."""
    crc = first.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        at = np.flatnonzero(length >> k & 1)
        crc[at] = _apply(_advances()[k], crc[at])
    return crc ^ second


def _chunks(texts: Iterable[str | None]) -> Iterator[bytes]:
    """The texts in chunks, cut between words, with a line break as the last word of each text."""
    parts, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").translate(_READ) + b" \n "
        at = 0
        while size + len(data) - at >= CHUNK:
            cut = data.find(b" ", at + max(0, CHUNK - size - 1)) + 1 or len(data)
            yield b"".join([*parts, data[at:cut]])
            parts, size, at = [], 0, cut
        parts.append(data[at:])
        size += len(data) - at
    yield b"".join(parts)


def payloads(chunk: bytes) -> np.ndarray:
    """The payload of each word of a chunk in order: its CRC, and its length in the upper half."""
    words = chunk.split(b" ")
    automaton, names = ahocorasick.Automaton(), {}
    for word in set(words) - {b"", b"\n"}:
        name = word
        if len(word) > LONG_WORD:
            name = names[word] = b"\0%d" % len(names)
        automaton.add_word(f" {name.decode('latin-1')} ", zlib.crc32(word) | len(word) << 32)
    if names:
        chunk = b" ".join([names.get(word, word) for word in words])
    del words
    automaton.add_word(" \n ", END)
    automaton.make_automaton()
    return np.fromiter((found for _, found in automaton.iter(f" {chunk.decode('latin-1')} ")), np.uint64)


def features(texts: Iterable[str | None], buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Chunk by chunk: the text number of each word, then text number and bucket of each feature."""
    number, before = 0, np.zeros(1, np.uint64)
    for chunk in _chunks(texts):
        found = np.concatenate([before, payloads(chunk)])
        owner = number + np.cumsum(found == END) - (found[0] == END)
        crc, length = found.astype(np.uint32), (found >> np.uint64(32)).astype(np.int64)
        word = np.flatnonzero(length[1:]) + 1
        pair = word[length[word - 1] > 0]
        spaced = join_crcs(crc[pair - 1], np.full(len(pair), zlib.crc32(b" "), np.uint32), np.ones(len(pair), np.int64))
        pairs = join_crcs(spaced, crc[pair], length[pair])
        yield owner[word], owner[np.concatenate([word, pair])], np.concatenate([crc[word], pairs]) % np.uint32(buckets)
        number, before = int(owner[-1]), found[-1:]


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, bucket in features(batch["text"], buckets):
                total += np.bincount(bucket, minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counted = docs.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in counted.collect():  # a row per bucket
        out[row["bucket"]] = row["n"]
    return out


def weigh(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document.

    A bucket's gain is its smoothed log ratio between ``target`` and ``docs``, in thousandths;
    the weight is the mean gain of a document's features, 0 without any.
    """
    corpus, wanted = bucket_counts(docs, buckets), bucket_counts(target, buckets)
    ratio = ((wanted + 1) * float(corpus.sum() + buckets)) / ((corpus + 1) * float(wanted.sum() + buckets))
    gains = np.array([math.floor(1000 * math.log(x)) for x in ratio])

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n_words, n_features, gain = np.zeros((3, len(batch)), np.int64)
            for words, owner, bucket in features(batch["text"], buckets):
                np.add.at(n_words, words, 1)
                np.add.at(n_features, owner, 1)
                np.add.at(gain, owner, gains[bucket])
            weight = gain // np.maximum(n_features, 1)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_words": n_words, "n_features": n_features, "weight": weight})

    return docs.select("doc_id", "text").mapInPandas(rate, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, most like ``target`` first.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` (the weight with
    noise that depends on ``seed`` and the id) and ``rank``, null where a document isn't drawn.
    Equal scores go to the smaller id. A null text has no words. Repeated rows are scored and
    drawn each. A row without an id has no score and is never drawn.

    Scores are whole thousandths of logarithms, so there are only some ten thousand
    different ones at any size, and noise spreads the documents over them.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(share)))
    scored = cut_lineage(weigh(docs, target, buckets).withColumn("score", F.col("weight") + noise))
    fits = F.col("score").isNotNull() & (F.col("n_words") >= min_words)
    counts = scored.where(fits).groupBy("score").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = counts.select("score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("before"))
    drawn = F.floor(counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).scalar() * percent / 100)
    rank = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = scored.where(fits).join(places, "score").withColumn("rank", rank)
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    ranked = ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    return ranked.union(scored.where(~fits).select(*columns, F.lit(None).cast("long")))


def draw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the quarter of a corpus folder's documents that is most like its benchmark texts."""
    docs, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
