"""Document quality: base rules, and distance from what a language usually looks like.

A document's shares of character classes and of its language's commonest words are compared
with the same shares over all documents of that language, by Jensen-Shannon distance. Short
documents say too little about shares and are left to the base rules.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysight.session import cut_lineage

COMMON_WORDS = 50
#: Different words that a task counts before it hands the counts on.
COUNTED_WORDS = 300_000
MIN_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.5

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_FOLLOWS = (_BYTES >= 0x80) & (_BYTES < 0xC0)
_LETTER = [(_BYTES >= lo) & (_BYTES <= hi) for lo, hi in (b"az", b"AZ", b"09")]
_MARK = np.isin(_BYTES, list(b".,;:!?'\"-()"))
_WIDE = _BYTES >= 0xC0
_CLASSES = np.stack([*_LETTER, _SPACE, _MARK, _SYMBOL, _WIDE])
#: Character classes: lower case, upper case, digits, space, punctuation, symbols, beyond ASCII, other.
_CLASSES = np.vstack([_CLASSES, ~_CLASSES.any(axis=0) & ~_FOLLOWS]).astype(float)

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, characters array<double>, words array<double>"


def _text(value: str | None) -> bytes:
    return (value or "").encode("utf-8", "surrogatepass")


def language(lang: Column) -> Column:
    """The language code if it is one (two or three letters), else empty: at most 18,279 values."""
    return F.when(lang.rlike("^[a-z]{2,3}$"), lang).otherwise("")


def _repeated_words(words: list[bytes], size: int = 5) -> int:
    """How many words lie in a window of ``size`` words that the text holds more than once."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words], np.uint64) + np.uint64(1)
    keys = np.zeros(n, np.uint64)
    for k in range(size):
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + n]
    _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[place] > 1)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + size, -1)
    return int((np.cumsum(edge) > 0).sum())


def _repeated_lines(text: bytes) -> int:
    lines = Counter(line for line in text.split(b"\n") if line.split(None, 1))
    return sum(lines.values()) - len(lines)


def common_words(docs: DataFrame, top: int = COMMON_WORDS) -> dict[str, list[bytes]]:
    """The commonest words of each language, over all documents."""

    def rows(counts: dict[str, Counter]) -> pd.DataFrame:
        return pd.DataFrame([(lang, w, n) for lang, own in counts.items() for w, n in own.items()], columns=["lang", "word", "n"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = {}
        size = 0
        for batch in batches:
            for lang, value in zip(batch["lang"], batch["text"]):
                own = counts.setdefault(lang, Counter())
                size -= len(own)
                own.update(_text(value).lower().split())
                size += len(own)
                if size >= COUNTED_WORDS:
                    yield rows(counts)
                    counts, size = {}, 0
        yield rows(counts)

    counts = docs.select(language(F.col("lang")).alias("lang"), "text").mapInPandas(count, "lang string, word binary, n long")
    totals = counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    best = totals.withColumn("k", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))).where(F.col("k") <= top)
    found: dict[str, list[bytes]] = {}
    for row in best.orderBy("lang", "k").collect():
        found.setdefault(row["lang"], []).append(bytes(row["word"]))
    return found


def measure(docs: DataFrame, common: dict[str, list[bytes]], top: int = COMMON_WORDS) -> DataFrame:
    """Counts of the base rules and both histograms of every document."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = {lang: {w: k for k, w in enumerate(words)} for lang, words in common.items()}
        for batch in batches:
            rows = []
            for doc_id, lang, value in zip(batch["doc_id"], batch["lang"], batch["text"]):
                text, place = _text(value), places.get(lang, {})
                words = text.lower().split()
                seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                shares = np.zeros(top + 1)
                for word, n in Counter(map(place.get, words)).items():
                    shares[top if word is None else word] = n
                chars = int(seen[~_FOLLOWS & ~_SPACE].sum())
                rows.append((doc_id, lang, len(words), chars, int(seen[_SYMBOL].sum()), _repeated_lines(text), _repeated_words(text.split()), _CLASSES @ seen, shares))
            frame = pd.DataFrame(rows, columns=["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "characters", "words"])
            yield frame.astype({"doc_id": "Int64"})

    return docs.select("doc_id", language(F.col("lang")).alias("lang"), "text").mapInPandas(counts, f"doc_id long, lang string, {MEASURES}")


def js_distance(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, from 0 to 1) of the rows of two arrays of counts."""
    p, q = (x / np.maximum(x.sum(axis=-1, keepdims=True), 1e-300) for x in (one, other))
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return np.sqrt(np.maximum(parts.sum(axis=-1) / 2, 0))


def judge(docs: DataFrame, min_words: int = MIN_WORDS, max_characters: float = MAX_CHARACTER_DISTANCE, max_words: float = MAX_WORD_DISTANCE) -> DataFrame:
    """Judge rows with ``doc_id``, ``lang`` and ``text``: the measures, both distances and ``kept``.

    ``base_failed`` marks under 10 words, or over a fifth of them in repeated five-word
    windows. Otherwise a document of ``min_words`` or more is kept if both distances are within
    their limits, and a shorter one is. A null text has no words. Repeated rows stay repeated.
    """
    measured = cut_lineage(measure(docs, common_words(docs)))
    totals = [F.sum(F.col(c)[k]).alias(f"{c}_{k}") for c, n in (("characters", len(_CLASSES)), ("words", COMMON_WORDS + 1)) for k in range(n)]
    usual = {}
    for row in measured.groupBy("lang").agg(*totals).collect():  # a row per language code
        values = np.array(row[1:], float)
        usual[row["lang"]] = values[: len(_CLASSES)], values[len(_CLASSES) :]

    @F.pandas_udf("characters double, words double")
    def distances(lang: pd.Series, characters: pd.Series, words: pd.Series) -> pd.DataFrame:
        if not len(lang):
            return pd.DataFrame({"characters": [], "words": []}, dtype=float)
        pairs = [js_distance(np.stack(own), np.stack([usual[x][k] for x in lang])) for k, own in enumerate((characters, words))]
        return pd.DataFrame({"characters": pairs[0], "words": pairs[1]})

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = measured.withColumns({"base_failed": failed, "distance": distances("lang", "characters", "words")})
    usual_enough = (F.col("distance.characters") <= max_characters) & (F.col("distance.words") <= max_words)
    return judged.withColumn("kept", ~F.col("base_failed") & ((F.col("n_words") < min_words) | usual_enough))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the quality of every document of a corpus folder."""
    judged = judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", F.col("distance.characters").alias("character_distance"), F.col("distance.words").alias("word_distance"))
